"""Render table cells as aligned columns of fixed-width text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

CELL_SEPARATOR = " | "


class Cell(NamedTuple):
    """A table cell's text lines, column span and row span."""

    lines: list[str]
    n_columns: int
    n_rows: int


def width_of(text: str) -> int:
    """Return the display width of ``text`` in a fixed-width font."""
    if text.isascii():
        return len(text)
    spacing_characters = (
        character
        for character in text
        if unicodedata.category(character) not in ("Mn", "Me", "Cf")
    )
    return sum(
        2 if unicodedata.east_asian_width(character) in ("W", "F") else 1
        for character in spacing_characters
    )


def wrap(text: str, width: int) -> Iterator[str]:
    """Wrap ``text`` at spaces into lines of at most ``width`` columns, splitting only words that exceed that width."""
    line, line_width = "", 0
    for word in re.findall(" ?[^ ]+", text):
        for chunk in (
            [word] if width_of(word.lstrip(" ")) <= width else re.findall(" ?.", word)
        ):
            if line and line_width + width_of(chunk) > width:
                yield line
                line, line_width, chunk = "", 0, chunk.lstrip(" ")
            line = line + chunk
            line_width = line_width + width_of(chunk)
    yield line


def align(rows: list[list[Cell]]) -> list[str]:
    """Render a table as aligned lines. Each column fits its widest cell, ignoring the last cell of each row."""
    grid = list(_assign_grid_columns(rows))
    spans_by_end = {0: []}
    for cells in grid:
        for start_col, end_col, lines in cells:
            width = (
                max(map(width_of, lines)) + len(CELL_SEPARATOR)
                if lines and end_col < cells[-1][1]
                else 0
            )
            spans_by_end.setdefault(end_col, []).append((start_col, width))
    col_offsets, offset = {}, 0
    for boundary in sorted(spans_by_end):
        offset = col_offsets[boundary] = max(
            [
                offset,
                *(
                    col_offsets[start_col] + width
                    for start_col, width in spans_by_end[boundary]
                ),
            ]
        )

    result = []
    for cells in grid:
        if len(cells) == 1 and not col_offsets[cells[0][0]]:
            result += cells[0][2]
            continue
        height = max((len(lines) for _, _, lines in cells), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for start_col, _, lines in cells:
            for line_index, line in enumerate(lines):
                parts[line_index].append(
                    CELL_SEPARATOR.rjust(
                        col_offsets[start_col] - line_widths[line_index]
                    )
                    + line
                    if col_offsets[start_col]
                    else line
                )
                line_widths[line_index] += width_of(parts[line_index][-1])
        result += map("".join, parts)
    return result


def _assign_grid_columns(
    rows: list[list[Cell]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Assign each cell an end-exclusive column range, skipping columns occupied by row spans from earlier rows."""
    row_spans = {}
    for row_index, cells in enumerate(rows):
        grid_row, start_col = [], 0
        for cell in cells:
            while (span := row_spans.get(start_col)) and span[1] > row_index:
                start_col = span[0]
            row_spans[start_col] = (start_col + cell.n_columns, row_index + cell.n_rows)
            grid_row.append((start_col, start_col + cell.n_columns, cell.lines))
            start_col += cell.n_columns
        yield grid_row
