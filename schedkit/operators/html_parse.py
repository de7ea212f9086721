"""Tolerant HTML tokenising inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` inside
``mapInArrow``: each task reads Arrow batches of (fetch_id, html) and emits
Arrow batches of links or of tables.  No page leaves its task and nothing is
collected to the driver.  Entities are decoded; text inside ``<script>`` and
``<style>`` is never content (the parser treats those elements as raw text,
so a ``<table>`` inside a script is not a table).
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

from schedkit.operators.batches import by_size

# Bytes of pages that are parsed before their links or tables are handed on.  Parsed cells take many times
# the memory of their text, so a task holds those of a few pages only, however many it reads.
PARSED_BYTES = 1_000_000

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
CELL_TAGS = frozenset(("td", "th"))
CELL_TRIM = " \t\r\n"


_MAX_INT = 2**31 - 1


def span_value(raw) -> int:
    """A colspan or rowspan attribute: a positive 32-bit integer, else 1."""
    if raw is None:
        return 1
    text = raw.strip(CELL_TRIM)
    if text.isascii() and text.isdigit():
        digits = text.lstrip("0")
        if digits and len(digits) <= 10 and int(digits) <= _MAX_INT:
            return int(digits)
    return 1


class LinkParser(HTMLParser):
    """Collects every ``<a>`` with an href attribute, in document order.

    Each link records its href, all text inside it and whether it sits inside
    a ``<dl>`` whose class list holds ``dl-horizontal``.  An ``<a>`` opened
    while another is open closes the first one, as HTML parsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[list] = []
        self._open: list | None = None
        self._stack: list[tuple[str, bool]] = []
        self._raw = 0

    def _in_container(self) -> bool:
        return any(flag for _, flag in self._stack)

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_ELEMENTS:
            self._raw += 1
        if tag == "a":
            self._open = None
            attr = dict(attrs)
            if "href" in attr:
                self._open = [attr["href"] or "", [], self._in_container()]
                self.links.append(self._open)
        if tag in VOID_ELEMENTS:
            return
        flag = False
        if tag == "dl":
            classes = (dict(attrs).get("class") or "").split()
            flag = "dl-horizontal" in classes
        self._stack.append((tag, flag))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of <a/> or <td/>

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_ELEMENTS and self._raw:
            self._raw -= 1
        if tag == "a":
            self._open = None
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                del self._stack[i:]
                break

    def handle_data(self, data):
        if self._open is not None and not self._raw:
            self._open[1].append(data)


class TableParser(HTMLParser):
    """Collects the outermost ``<table>`` elements with their rows and cells.

    Rows are the table's own ``<tr>`` (``thead``/``tbody``/``tfoot`` are
    transparent, rows of nested tables are not rows of the outer table).  A
    cell ends at the next cell, row or table end when ``</td>`` is missing.
    The text of a cell is all text inside it, nested tables included, with
    spaces, tabs and line breaks trimmed from both ends unless ``trim`` is off.
    """

    def __init__(self, trim: bool = True):
        super().__init__(convert_charrefs=True)
        self._trim = trim
        self.tables: list[list[list[list]]] = []
        self._depth = 0
        self._row: list | None = None
        self._cell: list | None = None
        self._raw = 0

    def _close_cell(self):
        if self._cell is not None:
            text = "".join(self._cell[1])
            self._cell[1] = text.strip(CELL_TRIM) if self._trim else text
            self._cell = None

    def _close_row(self):
        self._close_cell()
        self._row = None

    def _open_row(self):
        self._close_row()
        self._row = []
        self.tables[-1].append(self._row)

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_ELEMENTS:
            self._raw += 1
            return
        if tag == "table":
            if self._depth == 0:
                self.tables.append([])
            self._depth += 1
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._open_row()
        elif tag in CELL_TAGS:
            self._close_cell()
            if self._row is None:
                self._open_row()
            attr = dict(attrs)
            self._cell = [tag, [], span_value(attr.get("colspan")),
                          span_value(attr.get("rowspan"))]
            self._row.append(self._cell)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of <a/> or <td/>

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_ELEMENTS:
            if self._raw:
                self._raw -= 1
            return
        if tag == "table":
            if self._depth == 1:
                self._close_row()
            if self._depth:
                self._depth -= 1
            return
        if self._depth != 1:
            return
        if tag in CELL_TAGS:
            self._close_cell()
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and not self._raw:
            self._cell[1].append(data)

    def finish(self):
        self.close()
        if self._depth:
            self._close_row()
        return self.tables


def parse_links(html: str) -> list[list]:
    p = LinkParser()
    p.feed(html)
    p.close()
    return [[href, "".join(parts), flag] for href, parts, flag in p.links]


def parse_tables(html: str, trim: bool = True) -> list[list[list[list]]]:
    p = TableParser(trim)
    p.feed(html)
    return p.finish()


LINK_FIELDS = [
    ("link_ord", pa.int32()), ("href", pa.string()), ("text", pa.string()),
    ("in_container", pa.bool_()),
]
LINK_DDL = "link_ord int, href string, text string, in_container boolean"

CELL_TYPE = pa.struct([("tag", pa.string()), ("text", pa.string()),
                       ("colspan", pa.int32()), ("rowspan", pa.int32())])
TABLE_FIELDS = [("table_ord", pa.int32()), ("rows", pa.list_(pa.list_(CELL_TYPE)))]
TABLE_DDL = ("table_ord int, "
             "rows array<array<struct<tag:string,text:string,colspan:int,rowspan:int>>>")


def _carry(batch, keep, index):
    """Columns of ``keep`` repeated once per output row (``index`` = source row)."""
    idx = pa.array(index, type=pa.int64())
    return [batch.column(k).take(idx) for k in keep], [batch.schema.field(k) for k in keep]


def links_from_batches(batches, keep=("fetch_id",)):
    """mapInArrow body: page batches (``keep`` columns + html) -> one row per link."""
    for batch in by_size(batches, "html", PARSED_BYTES):
        htmls = batch.column("html").to_pylist()
        index, ords, hrefs, texts, flags = [], [], [], [], []
        for row, html in enumerate(htmls):
            if html is None:
                continue
            for i, (href, text, flag) in enumerate(parse_links(html), start=1):
                index.append(row)
                ords.append(i)
                hrefs.append(href)
                texts.append(text)
                flags.append(flag)
        kept, fields = _carry(batch, keep, index)
        arrays = kept + [pa.array(ords, pa.int32()), pa.array(hrefs, pa.string()),
                         pa.array(texts, pa.string()), pa.array(flags, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
            fields + [pa.field(n, t) for n, t in LINK_FIELDS]))


def tables_from_batches(batches, keep=("fetch_id",), trim=True):
    """mapInArrow body: page batches (``keep`` columns + html) -> one row per outermost table."""
    for batch in by_size(batches, "html", PARSED_BYTES):
        htmls = batch.column("html").to_pylist()
        index, ords, tables = [], [], []
        for row, html in enumerate(htmls):
            if html is None:
                continue
            for t, rows in enumerate(parse_tables(html, trim), start=1):
                index.append(row)
                ords.append(t)
                tables.append([[{"tag": c[0], "text": c[1], "colspan": c[2], "rowspan": c[3]}
                                for c in r] for r in rows])
        kept, fields = _carry(batch, keep, index)
        arrays = kept + [pa.array(ords, pa.int32()),
                         pa.array(tables, type=TABLE_FIELDS[1][1])]
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
            fields + [pa.field(n, t) for n, t in TABLE_FIELDS]))
