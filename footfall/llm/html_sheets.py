"""Inline the rules from a page's embedded stylesheets that affect text visibility and layout.

Supports tag, class and id selectors with descendant and child combinators. Any other selector, such as
``:hover``, matches nothing. Media queries are evaluated against a desktop viewport.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from footfall.llm.html_tree import Element

_VIEWPORT_WIDTH_PX = 1280
_PIXELS_PER_EM = 16

# Opacity is excluded because stylesheets mostly set it to zero for text that later fades in.
_DECLARATION = re.compile(
    r"(?<![\w-])(?:display|visibility|white-space)\s*+:[^;]*", re.IGNORECASE
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_COMPOUND_SELECTOR = re.compile(r"(\*|[a-zA-Z][\w-]*+)?((?:[.#][\w-]++)*+)")
_WIDTH_MEDIA_QUERY = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)\s*\)"
)


class _CompoundSelector(NamedTuple):
    """The simple selectors (tag, classes, id) an element must match, and whether a child combinator precedes them."""

    marks: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    """A CSS rule. Rules sort in cascade order, from lowest to highest precedence."""

    specificity: tuple[int, int, int]
    number: int
    steps: list[_CompoundSelector]
    declarations: str


def inline_stylesheets(body: Element) -> None:
    """Prepend the matching stylesheet declarations to each element's ``style`` attribute.

    The body is skipped: a page that hides its entire body only does so until its scripts have run.
    """
    rules_by_selector = defaultdict(list)
    for rule in _parse_rules(body):
        rules_by_selector[min(rule.steps[-1].marks)].append(rule)

    def visit(parent: Element, ancestors: list[set[str]]) -> None:
        for element in parent.children:
            if isinstance(element, Element):
                path = [*ancestors, _get_simple_selectors(element)]
                rules = (
                    rule
                    for key in path[-1]
                    for rule in rules_by_selector.get(key, ())
                    if _matches_selector(rule.steps, path)
                )
                if declarations := [rule.declarations for rule in sorted(rules)]:
                    element.attributes["style"] = ";".join(
                        [*declarations, element.attributes.get("style", "")]
                    )
                visit(element, path)

    if rules_by_selector:
        visit(body, [{"*", "html"}, _get_simple_selectors(body)])


def _iter_stylesheets(parent: Element) -> Iterator[str]:
    for element in parent.children:
        if not isinstance(element, Element) or element.tag == "template":
            continue
        if element.tag != "style":
            yield from _iter_stylesheets(element)
        elif _matches_media_queries(element.attributes.get("media") or "all"):
            yield "".join(text for text in element.children if isinstance(text, str))


def _parse_rules(body: Element) -> Iterator[_Rule]:
    raw_rules = (
        (selector, declarations)
        for stylesheet in _iter_stylesheets(body)
        for selectors, declarations in _parse_blocks(stylesheet)
        for selector in re.sub(r"\([^()]*+\)", "", selectors).split(",")
    )
    for source_order, (selector, declarations) in enumerate(raw_rules):
        if compounds := _parse_selector(selector):
            prefixes = [
                simple[0]
                for compound in compounds
                for simple in compound.marks
                if simple != "*"
            ]
            yield _Rule(
                (prefixes.count("#"), prefixes.count("."), len(prefixes)),
                source_order,
                compounds,
                declarations,
            )


def _parse_blocks(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and supported declarations of each block that applies to the viewport."""
    prelude_stack, active_stack = [], [True]
    for text, brace in re.findall(
        r"([^{}]*+)([{}]|\Z)", _COMMENT_OR_STRING.sub("", stylesheet)
    ):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2].strip())
            keyword = prelude_stack[-1][:6].lower()
            queries = prelude_stack[-1][6:]
            active_stack.append(
                active_stack[-1]
                and keyword == "@media"
                and _matches_media_queries(queries)
            )
        elif prelude_stack:
            selectors = prelude_stack.pop()
            declarations = _DECLARATION.findall(text)
            active_stack.pop()
            if active_stack[-1] and declarations:
                yield selectors, ";".join(declarations)


def _matches_media_queries(queries: str) -> bool:
    def matches_term(term: str) -> bool:
        if match := _WIDTH_MEDIA_QUERY.fullmatch(term):
            pixels = float(match[2]) * (1 if match[3] == "px" else _PIXELS_PER_EM)
            return (
                _VIEWPORT_WIDTH_PX >= pixels
                if match[1] == "min"
                else _VIEWPORT_WIDTH_PX <= pixels
            )
        return term in ("all", "screen", "only screen", "not print")

    return any(
        all(matches_term(term.strip()) for term in query.split(" and "))
        for query in queries.lower().split(",")
    )


def _parse_selector(selector: str) -> list[_CompoundSelector]:
    """Split a selector into compound selectors, outermost first. Return an empty list if it is unsupported."""
    compounds = []
    parts = selector.replace(">", " > ").split()
    for previous, part in zip(["", *parts], parts):
        if match := _COMPOUND_SELECTOR.fullmatch(part):
            simple_selectors = {
                *re.findall(r"[.#][\w-]+", match[2]),
                (match[1] or "*").lower(),
            }
            compounds.append(
                _CompoundSelector(
                    frozenset(simple_selectors - {"*"} or simple_selectors),
                    previous == ">",
                )
            )
        elif part != ">":
            return []
    return compounds


def _get_simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _matches_selector(compounds: list[_CompoundSelector], path: list[set[str]]) -> bool:
    """Return whether the last element of ``path`` matches. Tracks all candidate depths to avoid backtracking."""
    candidates = [len(path) - 1]
    for compound in reversed(compounds):
        depths = [depth for depth in candidates if compound.marks <= path[depth]]
        if not depths:
            return False
        candidates = (
            [depth - 1 for depth in depths if depth]
            if compound.is_child
            else range(depths[-1])
        )
    return True
