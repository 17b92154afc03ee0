"""Render an HTML element tree as plain text with block spacing, list markers, indentation and aligned tables."""

import itertools
import re
import string
import unicodedata
from collections import Counter
from typing import NamedTuple

from footfall.llm.html_sheets import inline_stylesheets
from footfall.llm.html_styles import Style, get_visible_children, compute_style
from footfall.llm.html_tree import CELL_TAGS, LIST_TAGS, Element, parse

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]+")
_CELL_SEPARATOR = " | "
# Longer cells are written in full but do not widen the column for other rows.
_MAX_COLUMN_WIDTH = 60
# Past this many columns, colspan is ignored so that markup cannot cause unbounded padding.
_MAX_SPANNED_COLUMNS = 1000
# Roman numerals keyed by value.
_ROMAN_NUMERALS = dict(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)


def render(html: str) -> str:
    """Return all visible text of an HTML page."""
    body, flow = parse(html), _TextFlow()
    inline_stylesheets(body)
    flow.add(body, Style())
    return "\n".join(flow.finish())


class _TextFlow:
    """Accumulates output lines from top to bottom. Adjacent breaks and spaces collapse into the largest one."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False

    def finish(self) -> list[str]:
        return [
            "".join(fragments).replace("\xa0", " ").replace("\xad", "").rstrip()
            for fragments in self._lines
        ]

    def add(self, node: Element | str, parent_style: Style, marker: str = "- ") -> None:
        if isinstance(node, str):
            if parent_style.visible and parent_style.sized:
                self._add_text(node, parent_style.preformatted)
        elif style := compute_style(node, parent_style):
            self._separate(style.breaks)
            if node.tag == "br":
                self._breaks += 1
            elif node.tag == "table":
                self._add_lines(_render_table(node, style))
            elif node.tag == "li" and style.breaks:
                self._add_lines(_content(node, style), marker)
            elif node.tag in ("blockquote", "dd") and style.breaks:
                self._add_lines(_content(node, style), "  ")
            else:
                self.add_children(node, style)
            self._separate(style.breaks)

    def add_children(self, element: Element, style: Style) -> None:
        markers = _build_list_markers(element, style) if element.tag == "ol" else {}
        for child in get_visible_children(element):
            if (
                element.tag in LIST_TAGS
                and isinstance(child, Element)
                and child.tag in LIST_TAGS
            ):
                self._add_lines(_content(Element("div", children=[child]), style), "  ")
            else:
                self.add(child, style, markers.get(child, "- "))

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(
                text.removeprefix("\n" if self._breaks > 1 else "").split("\n")
            ):
                self._breaks += bool(index)
                self._write(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space |= text.startswith(" ")
            self._write(text.strip(" "))
            self._space |= text.endswith(" ")

    def _add_lines(self, lines: list[str], prefix: str = "") -> None:
        """Append rendered lines, starting the first with ``prefix`` and indenting the rest to match."""
        self._separate(1)
        for index, line in enumerate(lines):
            self._write((" " * len(prefix) if index else prefix) + line)
            self._breaks += 1

    def _separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]


def _content(element: Element, style: Style) -> list[str]:
    flow = _TextFlow()
    flow.add_children(element, style)
    return flow.finish()


def _get_visible_elements(
    element: Element, tags: frozenset[str] | set[str], style: Style
) -> list[tuple[Element, Style]]:
    return [
        (child, child_style)
        for child in element.elements(tags)
        if (child_style := compute_style(child, style))
    ]


def _build_list_markers(ordered_list: Element, style: Style) -> dict[Element, str]:
    items = _get_visible_elements(ordered_list, {"li"}, style)
    markers = {}
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = (
        _parse_int_attribute(ordered_list, "start", 1 if step > 0 else len(items))
        - step
    )
    for item, _ in items:
        number = _parse_int_attribute(item, "value", number + step)
        markers[item] = (
            f"{_format_list_number(number, item.attributes.get('type') or ordered_list.attributes.get('type'))}. "
        )
    return markers


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number as letters or Roman numerals according to the list's ``type``, falling back to decimal."""
    text = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            text = string.ascii_lowercase[letter_index] + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for value, numeral in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    else:
        return str(number)
    return text.upper() if list_type.isupper() else text


def _render_table(table: Element, style: Style) -> list[str]:
    groups = [
        group
        for tag in ("thead", "tbody", "tfoot")
        for group in _get_visible_elements(table, {tag}, style)
    ]
    rows = [row for group in groups for row in _layout_rows(*group)]
    widths = Counter()
    for start, end, lines in sorted(
        itertools.chain.from_iterable(rows), key=lambda cell: cell.end - cell.first
    ):
        required_width = min(
            _MAX_COLUMN_WIDTH, max(map(_width, lines), default=0)
        ) + len(_CELL_SEPARATOR)
        widths[end - 1] += max(
            0, required_width - sum(widths[column] for column in range(start, end))
        )
    offsets = list(
        itertools.accumulate(
            (widths[column] for column in range(max(widths, default=0))), initial=0
        )
    )
    lines = [
        line
        for caption in _get_visible_elements(table, {"caption"}, style)
        for line in _content(*caption)
    ]
    for row in rows:
        for texts in itertools.zip_longest(*(cell.lines for cell in row), fillvalue=""):
            fragments, line_width = [], 0
            for cell, text in zip(row, texts):
                fragments.append(
                    (
                        _CELL_SEPARATOR.rjust(offsets[cell.first] - line_width)
                        if cell.first
                        else ""
                    )
                    + text
                )
                line_width += _width(fragments[-1])
            lines.append("".join(fragments))
    return lines


def _layout_rows(group: Element, style: Style) -> list[list[_Cell]]:
    """Assign each row's cells to columns, skipping columns occupied by a rowspan from an earlier row."""
    rows, occupied_until = [], Counter()
    for row_index, (row, row_style) in enumerate(
        _get_visible_elements(group, {"tr"}, style)
    ):
        cells, column = [], 0
        for cell, cell_style in _get_visible_elements(row, CELL_TAGS, row_style):
            while occupied_until[column] > row_index:
                column += 1
            end = max(
                column + 1,
                min(
                    column + _parse_int_attribute(cell, "colspan", 1),
                    _MAX_SPANNED_COLUMNS,
                ),
            )
            if (
                rowspan := _parse_int_attribute(cell, "rowspan", 1)
                or len(group.children)
            ) > 1:
                for spanned_column in range(column, end):
                    occupied_until[spanned_column] = row_index + rowspan
            cells.append(_Cell(column, end, _content(cell, cell_style)))
            column = end
        rows.append(cells)
    return rows


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(text: str) -> int:
    """Return the monospace display width: wide East Asian characters count as two, combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
