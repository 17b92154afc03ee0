"""Parse arbitrary HTML into an element tree, inferring the tags that the standard makes optional."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories, named as in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# Self-closing syntax (a trailing slash in the start tag) only applies within these elements.
_FOREIGN_TAGS = frozenset({"math", "svg"})
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_CHILD_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"tr", "caption"}
# Scope boundaries: except for table tags, a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the open elements it implicitly closes and the boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}
# As in browsers, elements nested deeper than this become siblings, so no text is lost.
_MAX_DEPTH = 120

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def elements(self, tags: Collection[str]) -> list["Element"]:
        """Return the child elements whose tag is in ``tags``."""
        return [
            child
            for child in self.children
            if isinstance(child, Element) and child.tag in tags
        ]


def parse(html: str) -> Element:
    """Parse a page or fragment and return its body element. Malformed input never raises."""
    builder = _TreeBuilder()
    normalized = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    for event, value in _iter_parse_events(normalized):
        getattr(builder, event)(value)
    return builder.open[0]


def _iter_parse_events(html: str) -> Iterator[tuple[str, Element | str]]:
    pos, foreign_depth = 0, 0
    while match := _MARKUP.search(html, pos):
        yield "text", _decode_entities(html[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["closes"]:
            foreign_depth = max(0, foreign_depth - (tag in _FOREIGN_TAGS))
            yield "end", tag
        elif tag:
            pairs = reversed(_ATTRIBUTE.findall(match["attributes"]))
            yield "start", Element(
                tag,
                {
                    name.lower(): _decode_entities("".join(value))
                    for name, *value in pairs
                },
            )
            if (
                (foreign_depth or tag in _FOREIGN_TAGS)
                and match["attributes"].endswith("/")
                and tag not in _VOID_TAGS
            ):
                yield "end", tag
            elif tag in _RAW_TEXT_TAGS:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                yield "text", (
                    _decode_entities(html[pos:end])
                    if tag == "textarea"
                    else html[pos:end]
                )
                pos = end
            elif tag in _FOREIGN_TAGS:
                foreign_depth += 1
    yield "text", _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements. ``head`` needs no node because its content is never rendered."""

    def __init__(self):
        self.open = [Element("body")]

    def text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            self._insert(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            self.open[0].attributes = element.attributes | self.open[0].attributes
        elif tag in _TABLE_CHILD_TAGS:
            self._start_table_part(element)
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag == "table":
                self._close({"table"}, _SCOPE_TAGS)
            if tag in BLOCK_TAGS:
                self._close({"p"}, _SCOPE_TAGS)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self.open.pop()
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self._insert(Element(tag))
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_CHILD_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            was_open = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
            if tag == "p" and not was_open:
                self._insert(Element(tag))
        elif not self._close({tag}, _SCOPE_TAGS | BLOCK_TAGS) and (
            depth := self._find({tag}, _SCOPE_TAGS)
        ):
            # The element is misnested around a block. The block stays open as its last descendant.
            del self.open[depth]

    def _start_table_part(self, element: Element) -> None:
        """Close the open cell, row or row group as needed and insert missing parents. No-op outside a table."""
        depth = self._find({"table"}, {"template"})
        if not depth:
            return
        parents = [(ROW_GROUP_TAGS, "tbody"), ({"tr"}, "tr")][
            : 2 if element.tag in CELL_TAGS else int(element.tag == "tr")
        ]
        for tags, implied_tag in parents:
            depth += 1
            if depth == len(self.open) or self.open[depth].tag not in tags:
                self.open[depth:] = [Element(implied_tag)]
                self.open[depth - 1].children.append(self.open[depth])
        self.open[depth].children.append(element)
        self.open[depth + 1 :] = [element]

    def _push(self, element: Element) -> None:
        del self.open[_MAX_DEPTH:]
        self._insert(element)
        if element.tag not in _VOID_TAGS:
            self.open.append(element)

    def _insert(self, node: Element | str) -> None:
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            # Foster parenting: content inside a table but outside any cell is inserted before the table.
            self.open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a boundary tag."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return bool(depth)
