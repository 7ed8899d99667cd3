"""Render an HTML element tree as plain text."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from allotra.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Block elements with a vertical margin, rendered as a blank line.
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_WHITESPACE_PATTERN = re.compile(r" [ \t\n\f\r]+|[\t\n\f\r][ \t\n\f\r]*")
_COLUMN_SEPARATOR = " | "

# Maximum padded widths of a column and a row. Longer text overflows without alignment.
_MAX_COLUMN_WIDTH = 60
_MAX_ROW_WIDTH = 1_000
_MAX_SPAN = 100


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def render_lines(element: Element, in_item: bool = False) -> list[str]:
    """Render an element's content as lines of text, trimming leading and trailing blank lines."""
    builder = _LineBuilder(in_item)
    builder.add_children(element)
    builder.end_block(False)
    nonblank_indices = [
        index for index, line in enumerate(builder.lines) if line.strip()
    ]
    return (
        builder.lines[nonblank_indices[0] : nonblank_indices[-1] + 1]
        if nonblank_indices
        else []
    )


class _LineBuilder:
    """Accumulates rendered lines, collapsing adjacent margins into one blank line."""

    def __init__(self, in_item: bool):
        self.lines: list[str] = []
        self._in_item = in_item
        self._parts: list[str] = []
        self._space = self._margin = False
        self._number, self._step = None, 0

    def add_children(self, element: Element, verbatim: bool = False) -> None:
        preserves_whitespace = element.style.get("white-space", "").startswith("pre")
        verbatim = (
            verbatim or preserves_whitespace or element.tag in ("pre", "textarea")
        )
        for child in element.children:
            if not isinstance(child, str):
                self._add_element(child, verbatim)
            elif verbatim:
                is_pre_start = element.tag == "pre" and child is element.children[0]
                self._add_verbatim(
                    re.sub(r"\A\r?\n", "", child) if is_pre_start else child
                )
            else:
                self._add_text(child)

    def end_block(self, has_margin: bool) -> None:
        if self._parts:
            self._end_line()
        self._margin = self._margin or has_margin

    def _add_element(self, element: Element, verbatim: bool) -> None:
        tag = element.tag
        display = element.style.get("display", "")
        if tag == "br":
            return self._end_line()
        is_block = tag in _LINE_BREAK_TAGS or display in (
            "block",
            "flex",
            "grid",
            "list-item",
        )
        if not is_block or (display.startswith("inline") and tag != "table"):
            return self.add_children(element, verbatim)

        has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and self._in_item)
        self.end_block(has_margin)
        if tag == "table":
            self._add_table(element)
        elif tag in LIST_TAGS:
            self._add_list(element)
        elif tag == "li":
            self._add_indented(
                self._marker(element), render_lines(element, in_item=True)
            )
        elif tag in ("blockquote", "dd"):
            self._add_indented("  ", render_lines(element))
        else:
            self.add_children(element, verbatim)
        return self.end_block(has_margin)

    def _add_text(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space = self._space or text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def _add_verbatim(self, text: str) -> None:
        for line_no, line in enumerate(re.split(r"\r\n?|\n", text)):
            if line_no:
                self._end_line()
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        self._parts.append(" " + text if self._space and self._parts else text)
        self._space = False

    def _end_line(self) -> None:
        self._add_lines(["".join(self._parts)])
        self._parts = []

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self._margin = False

    def _add_indented(self, marker: str, lines: list[str]) -> None:
        continuation_lines = [line and " " * len(marker) + line for line in lines[1:]]
        self._add_lines([marker + line for line in lines[:1]] + continuation_lines)

    def _add_list(self, element: Element) -> None:
        outer_numbering = self._number, self._step
        self._number, self._step = None, 0
        if element.tag == "ol":
            num_items = sum(
                getattr(child, "tag", None) == "li" for child in element.children
            )
            default_start, self._step = (
                (num_items, -1) if "reversed" in element.attributes else (1, 1)
            )
            self._number = _number(element, "start", default_start)
        self.add_children(element)
        self._number, self._step = outer_numbering

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        number = _number(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        """Render a table, placing captions and other non-cell content first, as browsers do."""
        non_cell_nodes: list = []
        rows = list(_iter_table_rows(table, non_cell_nodes))
        self.add_children(table._replace(children=non_cell_nodes))
        self.end_block(False)
        self._add_lines(list(_align_table_rows(list(_placed(rows)))))


def _iter_table_rows(element: Element, non_cell_nodes: list) -> Iterator[list[Element]]:
    cells = []
    for child in element.children:
        tag = getattr(child, "tag", None)
        if tag in CELL_TAGS:
            cells.append(child)
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            yield from _iter_table_rows(child, non_cell_nodes)
        else:
            non_cell_nodes.append(child)
    if cells or element.tag == "tr":
        yield cells


def _placed(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign cells to columns, skipping columns occupied by a rowspan from an earlier row."""
    next_free_row: dict[int, int] = {}
    for row_no, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column < _MAX_ROW_WIDTH and next_free_row.get(column, 0) > row_no:
                column += 1
            colspan = min(max(_number(cell, "colspan", 1), 1), _MAX_SPAN)
            if (rowspan := _number(cell, "rowspan", 1)) > 1:
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), row_no + rowspan)
                )
            cells.append(_Cell(column, colspan, render_lines(cell)))
            column += colspan
        yield cells


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [len(_COLUMN_SEPARATOR)] * max(
        (cell.column + cell.span for cell in cells), default=0
    )
    for column, colspan, lines in cells:
        required_width = min(
            max(map(_display_width, lines), default=0), _MAX_COLUMN_WIDTH
        ) + len(_COLUMN_SEPARATOR)
        widths[column + colspan - 1] += max(
            0, required_width - sum(widths[column : column + colspan])
        )
    separator_offsets = [
        min(end - len(_COLUMN_SEPARATOR), _MAX_ROW_WIDTH)
        for end in accumulate(widths, initial=0)
    ]
    for row in rows:
        for line_no in range(max((len(cell.lines) for cell in row), default=0)):
            # After a row's first line, omit separators for cells with no remaining lines.
            row = [cell for cell in row if line_no < max(len(cell.lines), 1)]
            parts, line_width = [], 0
            for column, _, lines in row:
                separator = (
                    " " * (separator_offsets[column] - line_width) + _COLUMN_SEPARATOR
                    if column
                    else ""
                )
                parts.append(separator + "".join(lines[line_no : line_no + 1]))
                line_width += _display_width(parts[-1])
            yield "".join(parts).rstrip(" ")


def _display_width(text: str) -> int:
    """Return the terminal width, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
