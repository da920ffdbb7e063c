"""Extract the visible text from HTML pages, with a layout similar to a text browser's."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hushmark.llm.batches import sanitize_text, with_computed_columns
from hushmark.llm.html_media import Viewport
from hushmark.llm.html_style import Cascade
from hushmark.llm.html_tables import Cell, align, width_of, wrap
from hushmark.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    tags,
    unescape,
)

_HIDDEN_TAGS = tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_LIST_TAGS = tags("ul ol menu dir")
_PREFORMATTED_TAGS = tags("pre listing textarea xmp")
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | _PREFORMATTED_TAGS
    | tags("p blockquote dl figure hr table")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | _PREFORMATTED_TAGS | tags("caption option")
_FORM_CONTROL_TAGS = tags("button input select")
_INDENTS = {"blockquote": "  ", "dd": "  "}
_CONTEXT_TAGS = _LIST_TAGS | _PREFORMATTED_TAGS | tags("li table")
_VISIBLE_VALUE_INPUT_TYPES = tags(
    "text search email url tel number button submit reset"
)

_VISIBILITY = {"visible": True, "initial": True, "hidden": False, "collapse": False}
# Maps each CSS white-space value to (preserve newlines, preserve spaces).
_WHITE_SPACE = {
    **dict.fromkeys(("normal", "nowrap", "initial"), (False, False)),
    **dict.fromkeys(("pre", "pre-wrap", "break-spaces"), (True, True)),
    "pre-line": (True, False),
}

_NON_BREAKING_SPACE = "\N{NO-BREAK SPACE}"
_SPACES = re.compile("  +")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


@dataclass(frozen=True)
class RenderSettings:
    """The ``viewport`` used to evaluate media queries, and the width in columns at which table cells wrap."""

    viewport: Viewport = Viewport()
    cell_width: int = 80


def extract_text(
    pages_df: DataFrame,
    html_col: str = "html",
    settings: RenderSettings = RenderSettings(),
) -> DataFrame:
    """Add a ``text`` column with each page's visible text, including navigation and footers. Requires no shuffle.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break. List items
    get bullets or numbers and are indented when nested. Table cells are aligned in columns, and all but the last cell
    of a row wrap within their column. Whitespace is preserved in ``pre`` and where the ``white-space`` style requires.

    The output excludes scripts, styles, titles, comments, fallback content, closed ``details`` and ``dialog`` elements,
    and anything hidden by the ``hidden`` attribute or by ``display`` or ``visibility``, set inline or in the page's own
    style sheets. Unsupported CSS rules leave the text visible. The body itself is always rendered, since pages hide it
    only until a script has run. Null or empty HTML yields an empty string, and malformed HTML is repaired rather than
    rejected. Every page is rendered in full with the same logic, regardless of length, depth or number of CSS rules.
    """

    def render_batch(html: pa.Array) -> list[list[str]]:
        return [[render(page, settings) for page in html.to_pylist()]]

    return with_computed_columns(
        pages_df, "text STRING", render_batch, sanitize_text(html_col)
    )


def render(html: str, settings: RenderSettings = RenderSettings()) -> str:
    """Return the visible text of a single page."""
    page, flow = Page(html), _TextFlow()
    cascade = Cascade.of(page.style_sheets, settings.viewport)
    for ancestor in (page.html, page.body):
        ((_, style, cascade),) = cascade.styled([ancestor])
    context = (
        _LayoutContext(flow, settings.cell_width)
        .inside(page.body, style)
        ._replace(visible=True)
    )
    # Each layout generator yields one generator per child. An explicit stack avoids recursion on deeply nested pages.
    layout_stack = [_lay_out_children(page.body, {}, cascade, context)]
    while layout_stack:
        if child_layout := next(layout_stack[-1], None):
            layout_stack.append(child_layout)
        else:
            layout_stack.pop()
    lines = (
        line.replace(_NON_BREAKING_SPACE, " ")
        .replace("\N{SOFT HYPHEN}", "")
        .rstrip(" ")
        for line in flow.close()
    )
    return "\n".join(lines).strip("\n")


class _TextFlow:
    """A line buffer for a page or table cell. List items and block quotes are nested as indented boxes."""

    def __init__(self, width: int | None = None) -> None:
        self.width = width
        self._lines: list[str] = []
        self._inline: list[str] = []
        # Stack of open boxes, as (marker, number of preceding lines).
        self._boxes = [("", 0)]
        self._indent = 0
        self._unwritten_markers = ""
        self._n_blank_lines = 0

    def write(
        self, text: str, keep_newlines: bool = False, keep_spaces: bool = False
    ) -> None:
        text = (
            text.replace(" ", _NON_BREAKING_SPACE)
            if keep_spaces
            else text.replace("\t", " ").replace("\f", " ")
        )
        *complete_lines, remainder = (
            text.split("\n") if keep_newlines else [text.replace("\n", " ")]
        )
        for line in complete_lines:
            self._inline.append(line)
            self.end_line(even_if_empty=True)
        self._inline.append(remainder)

    def end_line(self, even_if_empty: bool = False, then_blank: bool = False) -> None:
        text, self._inline = "".join(self._inline).strip(" "), []
        if text:
            text = _SPACES.sub(" ", text)
            self.add_lines(
                list(wrap(text, self.width))
                if self.width and width_of(text) > self.width
                else [text]
            )
        if len(self._lines) > self._boxes[-1][1]:
            self._n_blank_lines = max(
                self._n_blank_lines + (even_if_empty and not text), then_blank
            )

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            self._lines += [
                *[""] * self._n_blank_lines,
                self._unwritten_markers.rjust(self._indent) + lines[0],
            ]
            self._lines += (
                [" " * self._indent + line for line in lines[1:]]
                if self._indent
                else lines[1:]
            )
            self._unwritten_markers, self._n_blank_lines = "", 0

    def open_box(self, marker: str) -> None:
        self.end_line()
        self._boxes.append((marker, len(self._lines)))
        self._indent += len(marker)
        self._unwritten_markers += marker

    def close(self) -> list[str]:
        """Close the innermost box, drop its trailing blank lines, and return all lines written so far."""
        self.end_line()
        marker, start_line = self._boxes.pop()
        self._indent -= len(marker)
        self._unwritten_markers = self._unwritten_markers.removesuffix(marker)
        if len(self._lines) > start_line:
            self._n_blank_lines = 0
        return self._lines


class _ListNumbering:
    """Generates the numeric markers for the items of an ordered list."""

    def __init__(self, element: Element) -> None:
        self.step = -1 if "reversed" in element.attributes else 1
        n_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        self.following = _get_int_attribute(
            element, "start", n_items if self.step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.following)
        self.following = number + self.step
        return f"{number}. "


class _LayoutContext(NamedTuple):
    """Layout state inherited from ancestor elements. ``rows`` holds the rows of the innermost table."""

    flow: _TextFlow
    cell_width: int
    visible: bool = True
    white_space: tuple[bool, bool] = _WHITE_SPACE["normal"]
    in_list: bool = False
    numbering: _ListNumbering | None = None
    rows: list[list[Cell]] | None = None

    def inside(self, element: Element, style: Mapping[str, str]) -> _LayoutContext:
        tag = element.tag
        if not style and tag not in _CONTEXT_TAGS:
            return self
        white_space = (
            _WHITE_SPACE["pre"] if tag in _PREFORMATTED_TAGS else self.white_space
        )
        return self._replace(
            visible=_VISIBILITY.get(style.get("visibility"), self.visible),
            white_space=_WHITE_SPACE.get(style.get("white-space"), white_space),
            in_list=self.in_list or tag in _LIST_TAGS,
            numbering=(
                _ListNumbering(element)
                if tag == "ol"
                else None if tag in _CONTEXT_TAGS else self.numbering
            ),
            rows=[] if tag == "table" else self.rows,
        )


def _lay_out_children(
    parent: Element, style: Mapping[str, str], cascade: Cascade, context: _LayoutContext
) -> Iterator:
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    is_flex_or_grid = style.get("display", "").endswith(("flex", "grid"))
    for child, child_style, child_cascade in cascade.styled(parent.children):
        if is_flex_or_grid:
            context.flow.write(" ")
        if isinstance(child, str):
            if context.visible and not is_collapsed:
                context.flow.write(child, *context.white_space)
        elif not is_collapsed or child.tag == "summary":
            if _resolve_display(child, child_style) != "none":
                layout_fn = (
                    _lay_out_cell if child.tag in CELL_TAGS else _lay_out_element
                )
                yield layout_fn(child, parent, child_style, child_cascade, context)
            if is_collapsed:
                return


def _resolve_display(element: Element, style: Mapping[str, str]) -> str:
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    default = "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline"
    return "none" if tag in _HIDDEN_TAGS else style.get("display", default)


def _lay_out_element(
    element: Element,
    _: Element,
    style: Mapping[str, str],
    cascade: Cascade,
    outer: _LayoutContext,
) -> Iterator:
    tag = element.tag
    flow = outer.flow
    context = outer.inside(element, style)
    is_block = tag == "table" or not _resolve_display(element, style).startswith(
        ("inline", "contents")
    )
    marker = _INDENTS.get(tag, "" if tag in _LIST_TAGS else None) if is_block else None
    if is_block and tag == "li":
        marker = outer.numbering.marker(element) if outer.numbering else "- "

    def write_separator() -> None:
        if is_block:
            flow.end_line(
                then_blank=tag in _PARAGRAPH_BREAK_TAGS
                and not (tag in _LIST_TAGS and outer.in_list)
            )
        elif tag in _FORM_CONTROL_TAGS or tag == "li":
            flow.write(" ")

    write_separator()
    if marker is not None:
        flow.open_box(marker)
    elif tag == "br":
        flow.end_line(even_if_empty=True)
    elif tag == "tr":
        context.rows.append([])
    elif (
        tag == "input"
        and context.visible
        and element.attributes.get("type", "text").lower() in _VISIBLE_VALUE_INPUT_TYPES
    ):
        flow.write(unescape(element.attributes.get("value", "")))
    yield from _lay_out_children(element, style, cascade, context)
    if marker is not None:
        flow.close()
    elif tag == "table":
        flow.end_line()
        flow.add_lines(align(context.rows))
    write_separator()


def _lay_out_cell(
    cell: Element,
    row: Element,
    style: Mapping[str, str],
    cascade: Cascade,
    outer: _LayoutContext,
) -> Iterator:
    is_last = cell is next(
        child for child in reversed(row.children) if not isinstance(child, str)
    )
    flow = _TextFlow(outer.flow.width if is_last else outer.cell_width)
    yield from _lay_out_children(
        cell, style, cascade, outer.inside(cell, style)._replace(flow=flow)
    )
    outer.rows[-1].append(
        Cell(
            flow.close(),
            max(_get_int_attribute(cell, "colspan", 1), 1),
            _get_int_attribute(cell, "rowspan", 1),
        )
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
