"""Compute an element's style from its tag, attributes and inline ``style`` declarations."""

import re
from typing import NamedTuple

from footfall.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, LIST_TAGS, Element

# Elements whose content browsers do not render as text.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
# Block elements with top and bottom margins.
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
# Input types whose value is not rendered as text.
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_ZERO_LENGTH_PATTERN = re.compile(r"[0.]+(?:[a-z]*|%)")


class Style(NamedTuple):
    """The computed style of an element.

    ``breaks`` is 0 for inline content, 1 for a block and 2 for a block surrounded by blank lines. The other
    fields are inherited.
    """

    breaks: int = 1
    visible: bool = True
    sized: bool = True
    preformatted: bool = False
    in_list: bool = False


def compute_style(element: Element, parent_style: Style) -> Style | None:
    """Return the element's computed style, or None if its entire subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    css = _parse_declarations(attributes["style"]) if "style" in attributes else {}
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = css.get(
        "display", "none" if is_hidden else "block" if tag in BLOCK_TAGS else "inline"
    )
    if (
        tag in _NON_RENDERED_TAGS
        or display == "none"
        or _ZERO_LENGTH_PATTERN.fullmatch(css.get("opacity", ""))
    ):
        return None
    has_margins = tag in _PARAGRAPH_BREAK_TAGS and not (
        tag in LIST_TAGS and parent_style.in_list
    )
    white_space = css.get(
        "white-space",
        "pre" if parent_style.preformatted or tag in _PREFORMATTED_TAGS else "normal",
    )
    return Style(
        breaks=0 if display.startswith(("inline", "contents")) else 1 + has_margins,
        visible={"visible": True, "hidden": False, "collapse": False}.get(
            css.get("visibility"), parent_style.visible
        ),
        sized=(
            not _ZERO_LENGTH_PATTERN.fullmatch(css["font-size"])
            if "font-size" in css
            else parent_style.sized
        ),
        preformatted=white_space.startswith("pre"),
        in_list=parent_style.in_list or tag in LIST_TAGS,
    )


def get_visible_children(element: Element) -> list[Element | str]:
    """Return the child nodes to render.

    A closed ``details`` shows only its summary, a drop-down its selected option and an ``input`` its value.
    """
    if (
        element.tag == "input"
        and element.attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
    ):
        return [" ", element.attributes.get("value", ""), " "]
    if element.tag == "details" and "open" not in element.attributes:
        return element.elements({"summary"})[:1]
    if element.tag == "select":
        groups = [element, *element.elements({"optgroup"})]
        options = [option for group in groups for option in group.elements({"option"})]
        if "multiple" in element.attributes:
            return [Element("div", children=[option]) for option in options]
        return [option for option in options if "selected" in option.attributes][
            -1:
        ] or options[:1]
    return element.children


def _parse_declarations(style: str) -> dict[str, str]:
    """Map each CSS property to its last value, giving precedence to ``!important`` declarations."""
    declarations = sorted(
        style.lower().split(";"), key=lambda declaration: "!" in declaration
    )
    pairs = (
        declaration.partition("!")[0].partition(":") for declaration in declarations
    )
    return {name.strip(): value.strip() for name, _, value in pairs if value}
