"""Extract visible text from web pages while preserving their layout."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import filterfalse, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from smeltery.functions.rows import quote_identifier
from smeltery.llm.arrays import slice_batches
from smeltery.llm.documents import readable
from smeltery.llm.html_styles import mark_hidden
from smeltery.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    decode_entities,
    parse_html,
    tag_set,
)
from smeltery.llm.shipping import with_library_shipped

# Tags that default browser style sheets hide, add margins to, indent, or render as preformatted text.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video"
)
_SPACED_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")

# Limits on column padding and cell spans. Wider cells are not truncated, but other rows are not padded to match.
_MAX_COLUMN_WIDTH = 80
_MAX_CELL_SPAN = 50

_SLICE_BYTES = 2 << 20
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]+)"
)


def extract_text(
    pages: DataFrame, key_col: str = "page_id", html: str = "html"
) -> DataFrame:
    """Return the key, page ``title`` (null if missing) and visible ``text`` for each input row.

    Paragraphs are separated by a blank line, list items are marked and indented, and table cells are aligned
    in columns. Text is omitted if hidden by its tag, the ``hidden`` attribute, an inline style, a closed dialog
    or details element, or a simple embedded CSS rule. External style sheets and scripts are ignored.

    Accepts HTML of any length or depth, including malformed markup. A null page produces empty text. Null and
    duplicate keys pass through, and other columns are ignored.
    """
    df = (
        pages.select(quote_identifier(key_col), quote_identifier(html))
        .toDF("key", "html")
        .withColumn("html", readable("html"))
    )
    schema = (
        StructType([df.schema["key"]])
        .add("title", StringType())
        .add("text", StringType())
    )
    return (
        with_library_shipped(df)
        .mapInArrow(_extract_text_batches, schema)
        .withColumnRenamed("key", key_col)
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    body = parse_html(html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    mark_hidden(body, html)
    titles = _children_by_tag("title", body)
    title = next(
        (" ".join("".join(element.children).split()) for element in titles), None
    )
    return title, "\n".join(_Flow().lines_of(body)).replace("\xa0", " ")


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "html"):
        titles, texts = zip(*map(render, batch["html"].to_pylist()))
        yield pa.record_batch(
            {"key": batch["key"], "title": pa.array(titles, pa.string()), "text": texts}
        )


class _Flow:
    """Render one layout box as lines of text. Child nodes inherit ``visible`` and ``preformatted``."""

    def __init__(
        self, visible: bool = True, preformatted: bool = False, in_item: bool = False
    ):
        self._visible = visible
        self._verbatim = preformatted
        self._in_item = in_item
        self._lines: list[str] = []
        self._open: list[str] = []
        self._spaced = False
        self._number: int | None = None

    def lines_of(self, element: Element) -> list[str]:
        self._add_all(element.children)
        self._end_block()
        nonempty_idx = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[nonempty_idx[0] : nonempty_idx[-1] + 1] if nonempty_idx else []
        )

    def _add_all(self, children: list[Element | str]) -> None:
        for child in children:
            if isinstance(child, str):
                self._add_text(child)
            elif child.tag not in _HIDDEN_TAGS:
                inherited = self._visible, self._verbatim
                self._add_element(child)
                self._visible, self._verbatim = inherited

    def _add_text(self, text: str) -> None:
        if not self._visible:
            return
        if self._verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._open.append(line)
                self._end_line()
        else:
            text = (
                _COLLAPSIBLE_WHITESPACE.sub(" ", text)
                if "  " in text or not text.isprintable()
                else text
            )
            if not self._open or self._open[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._open.append(text)

    def _add_element(self, element: Element) -> None:
        tag, style = element.tag, _parse_style(element)
        display = style.get(
            "display",
            "block" if tag in BLOCKS or tag in ("caption", "option") else "inline",
        )
        if display == "none":
            return
        if "visibility" in style:
            self._visible = style["visibility"] not in ("hidden", "collapse")
        self._verbatim |= tag in _PREFORMATTED_TAGS or style.get(
            "white-space", ""
        ).startswith("pre")
        if display.startswith("inline"):
            self._add_inline(element)
        else:
            has_margin = tag in _SPACED_TAGS and not (self._in_item and tag in LISTS)
            self._end_block(has_margin)
            self._add_block(element)
            self._end_block(has_margin)

    def _add_inline(self, element: Element) -> None:
        if element.tag == "br":
            self._end_line()
        elif element.tag == "input":
            attributes = element.attributes()
            if attributes.get("type", "text").lower() in (
                "text",
                "search",
                "submit",
                "button",
                "reset",
            ):
                self._add_text(f" {decode_entities(attributes.get('value', ''))} ")
        else:
            self._add_all(element.children)

    def _add_block(self, element: Element) -> None:
        tag, children = element.tag, element.children
        if tag in LISTS:
            outer_number, self._number = self._number, (
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self._add_all(children)
            self._number = outer_number
        elif tag == "li":
            marker = "- "
            if self._number is not None:
                number = _get_int_attribute(element, "value", self._number)
                marker, self._number = f"{number}. ", number + 1
            self._add_lines(self._box(in_item=True).lines_of(element), marker)
        elif tag in _INDENTED_TAGS or tag in _PREFORMATTED_TAGS:
            self._add_lines(
                self._box().lines_of(element), "  " * (tag in _INDENTED_TAGS)
            )
        elif tag == "table":
            rows = list(self._rows(children))
            self._end_block()
            self._add_lines(_align_columns(_build_table_grid(rows)))
        elif tag == "details" and "open" not in element.attributes():
            self._add_all(_children_by_tag("summary", element)[:1])
        else:
            self._add_all(children)

    def _rows(
        self, nodes: list[Element | str]
    ) -> Iterator[list[tuple[Element, list[str]]]]:
        """Yield each visible row as ``(cell, lines)`` pairs. Content outside cells is rendered before the table."""
        for node in nodes:
            if isinstance(node, str) or node.tag not in ("tr", *ROW_GROUPS):
                self._add_all([node])
            elif _is_visible(node) and node.tag != "tr":
                yield from self._rows(node.children)
            elif _is_visible(node):
                self._add_all([child for child in node.children if not _is_cell(child)])
                cells = filter(_is_visible, filter(_is_cell, node.children))
                yield [(cell, self._box().lines_of(cell)) for cell in cells]

    def _box(self, in_item: bool = False) -> "_Flow":
        return _Flow(self._visible, self._verbatim, in_item)

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        for line in lines:
            self._open.append(marker + line)
            self._end_line()
            marker = " " * len(marker)

    def _end_line(self) -> None:
        if self._spaced and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines.append("".join(self._open).rstrip(" "))
        self._open, self._spaced = [], False

    def _end_block(self, has_margin: bool = False) -> None:
        if self._open:
            self._end_line()
        self._spaced |= has_margin


def _children_by_tag(tag: str, element: Element) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _parse_style(element: Element) -> dict[str, str]:
    if element.tag != "dialog" and not (
        element.source and _MAY_HIDE.search(element.source)
    ):
        return {"display": "none"} if element.hidden else {}
    attributes = element.attributes()
    hidden = (
        element.hidden
        or "hidden" in attributes
        or element.tag == "dialog"
        and "open" not in attributes
    )
    declarations = dict(_DECLARATION.findall(attributes.get("style", "").lower()))
    return {"display": "none"} | declarations if hidden else declarations


def _is_visible(element: Element) -> bool:
    return not {"none", "hidden", "collapse"}.intersection(
        _parse_style(element).values()
    )


def _is_cell(node: Element | str) -> bool:
    return isinstance(node, Element) and node.tag in CELLS


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes().get(attribute, ""))
    return int(match[1]) if match else default


def _build_table_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[list[str]]]:
    """Arrange cell lines by row and column. Extra slots covered by ``colspan`` or ``rowspan`` are left empty."""
    grid, rowspan_ends = [], {}
    for row_idx, row in enumerate(rows):
        columns = []
        for cell, lines in row:
            start_col = len(columns)
            while (
                rowspan_ends.get(len(columns), 0) > row_idx
                and len(columns) < start_col + _MAX_CELL_SPAN
            ):
                columns.append([])
            for col_offset in range(
                min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN)
            ):
                rowspan_ends[len(columns)] = row_idx + _get_int_attribute(
                    cell, "rowspan", 1
                )
                columns.append([] if col_offset else lines)
        grid.append(columns)
    return grid


def _align_columns(grid: list[list[list[str]]]) -> list[str]:
    lines = [line for row in grid for line in zip_longest(*row, fillvalue="")]
    widths: dict[int, int] = {}
    for line in lines:
        for col, text in enumerate(line):
            widths[col] = max(
                widths.get(col, 0), min(_display_width(text), _MAX_COLUMN_WIDTH)
            )
    return [
        "  ".join(
            text + " " * (widths[col] - _display_width(text))
            for col, text in enumerate(line)
            if widths[col]
        )
        for line in lines
    ]


def _display_width(text: str) -> int:
    """Return the display width, counting wide East Asian characters as two columns and combining marks as zero."""
    if text.isascii():
        return len(text)
    base_chars = filterfalse(unicodedata.combining, text)
    return (
        sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
        or 1
    )
