import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_layout import render
from footfall.llm.html_text import extract_text
from tests.llm.corpus import sort_rows, make_documents_df

HTML_TO_TEXT_CASES = {
    "<h1>Title</h1>\n<p>One  <b>bold</b>,\n two<p>Three<br>four<div>five</div>six": (
        "Title\n\nOne bold, two\n\nThree\nfour\n\nfive\nsix"
    ),
    '<title>t</title><script>a="</p>"</script><!-- <p>no --><a title="a>b">x &lt; y&nbsp;&amp; 1 < 2</a><i': (
        "x < y & 1 < 2"
    ),
    '<p hidden>no<p>yes<span style="DISPLAY: none !important">no</span><template><p>no</template>': "yes",
    '<div style="visibility:hidden">no<i style="visibility:visible">yes</i></div><i style="opacity:0">no</i>': "yes",
    "<details><summary>More</summary>no</details><select><option>no<option selected>yes</select>": "More\nyes",
    "<ul><li>a<ol start=9><li>b<li hidden>no<li>c<br>d</ol><li>e</ul>f": "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>sense<dt>next</dl>": "2. a\n1. b\n\nterm\n  sense\nnext",
    "a<pre>\n  x  y\n\n z</pre><blockquote>q<p>r</blockquote>": "a\n\n  x  y\n\n z\n\n  q\n\n  r",
    "<table><caption>Cities<tr><th>Name<th>People<tr><td>서울<td>9<tr><td>Amsterdam<td>1</table>": (
        "Cities\nName      | People\n서울      | 9\nAmsterdam | 1"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td>d<br>e<td>f<tr><td colspan=2>wide cell<td>g</table>": (
        "a | b     | c\n  | d     | f\n  | e     |\nwide cell | g"
    ),
    "<table>stray<tfoot><td>foot<tbody><td><table><td>x<td>y</table></table>after": "stray\n\nx | y\nfoot\n\nafter",
    "<b><p>one</b> two</p>three</p><td>four": "one two\n\nthree\n\nfour",
    '<p>a <svg><title/><defs/><path d="M0"/><text>label</text></svg><p>rest': "a label\n\nrest",
    "<svg><title>no</title></svg><svg/>a<script/>no</script><i hidden/>no": "a",
    'Find<input value="maps"><input type=HIDDEN value=no><input type=submit value="Go &gt;">': "Find maps Go >",
    "<ol type=A start=26><li>x<li>y<li type=i value=1994>z<li value=0>w</ol>": "Z. x\nAA. y\nmcmxciv. z\n0. w",
    "<style>b{display:block} i{white-space:pre}</style>a<b>b</b><i>c  d</i>": "a\nb\nc  d",
    "<style media=print>b{display:none}</style><template><style>b{display:none}</style></template><b>a</b>": "a",
    "&#" + "9" * 5000 + ";": "\ufffd",
}
STYLED_HTML = '<div id=top class="box wide">a <p>b <i class=x>c</i></p> <i class=x style=display:inline>d</i></div><i>e</i>'
STYLESHEET_CASES = {
    ".x {display: none}": "abde",
    ".x {display: none !important}": "abe",
    "#top > i, .other {visibility: hidden}": "abce",
    "body DIV.box.wide i {visibility: hidden}": "abe",
    ".box.narrow, .X, p > div i {display: none}": "abcde",
    "#top p {display: block} .box p {display: none}": "abcde",
    "p {display: block} p {display: none": "ade",
    "div {visibility: hidden} p * {visibility: visible}": "ce",
    "p:hover, i[lang], b + i, b:not(u, p, s) {display: none}": "abcde",
    "@media print {p {display: none}} @media (max-width: 40em) {i {display: none}}": "abcde",
    "@import 'a;}'; /* i {display: none} */ @media screen and (min-width: 900px) {p {display: none}}": "ade",
    "body {display: none} p {opacity: 0; --display: none}": "abcde",
}
TAGS = "p div b a li ul ol table tr td th tbody caption h1 h2 br pre dd dl button span body".split()


@pytest.mark.parametrize("page", HTML_TO_TEXT_CASES, ids=range(len(HTML_TO_TEXT_CASES)))
def test_render_matches_browser_layout(page):
    assert render(page) == HTML_TO_TEXT_CASES[page]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_embedded_stylesheets_hide_matching_elements(sheet):
    assert (
        "".join(render(f"<style>{sheet}</style>{STYLED_HTML}").split())
        == STYLESHEET_CASES[sheet]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"{}>,;*(\"' ", "p", ".x", "/*", "@media ", "screen", "display:block"]
        ),
        max_size=20,
    )
)
def test_malformed_css_preserves_all_words(css_fragments):
    assert (
        "".join(render(f"<style>{''.join(css_fragments)}</style>{STYLED_HTML}").split())
        == "abcde"
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*TAGS, *(f"/{tag}" for tag in TAGS)]), max_size=30))
def test_malformed_html_renders_each_word_exactly_once(tags):
    text = render("".join(f"<{tag}> w{index} " for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<ul>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x" * 3000).count("x") == 3000


def test_extract_text_handles_edge_case_rows(spark):
    rows = [(1, None), (None, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>word" * 50_000)]
    pages_df = make_documents_df(spark, rows).selectExpr("*", "text AS html")
    expected = [
        (1, ""),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
    ]
    assert sort_rows(
        extract_text(pages_df).select("doc_id", "text").collect()
    ) == sort_rows(expected)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_preserves_visible_words_on_sample_pages(spark, small_data):
    texts = {
        page.page_id: page.text
        for page in queries.page_texts(spark, small_data).collect()
    }
    for page in queries.read_corpus_table(spark, small_data, "pages").collect():
        stripped = html.unescape(
            re.sub(r"(?s)<head>.*?</head>|<[a-z/!][^>]*>", " ", page.html)
        )
        assert re.findall(r"\w+", texts[page.page_id]) == re.findall(r"\w+", stripped)
