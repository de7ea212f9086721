"""Layout of one HTML table's row and column spans, run per table inside Arrow-batched tasks.

A row span moves every later cell of the rows it covers, so the layout depends on all
earlier rows; that sequential step runs here, one table at a time.  Each cell goes to
the first free column of its row and fills ``colspan`` columns in ``rowspan`` rows, as
browsers lay tables out; a row span past the last row is cut there.

Cells are placed as ranges of columns.  Only the finished grid repeats a text in
every column it covers.
"""

from __future__ import annotations

import pyarrow as pa


def occupancy_grid(rows: list[list[tuple]]) -> list[list]:
    """Lay out ``rows`` (lists of (text, colspan, rowspan))."""
    n = len(rows)
    # Per row: cells that rows above reach down with, then its own, as (start, end, text).
    from_above: list[list[tuple]] = [[] for _ in range(n)]
    placed: list[list[tuple]] = []
    for r, cells in enumerate(rows):
        spans = sorted(from_above[r], key=lambda s: s[0])
        own, col, at = [], 0, 0
        for text, colspan, rowspan in cells:
            while at < len(spans) and spans[at][0] <= col:
                col = max(col, spans[at][1])
                at += 1
            span = (col, col + colspan, text)
            own.append(span)
            for below in range(r + 1, min(r + rowspan, n)):
                from_above[below].append(span)
            col += colspan
        placed.append(from_above[r] + own)  # later cells lie on top where they overlap
    width = max((end for spans in placed for _, end, _ in spans), default=0)
    grid = []
    for spans in placed:
        row = [None] * width
        for start, end, text in spans:
            row[start:end] = [text] * (end - start)
        grid.append(row)
    return grid


GRID_TYPE = pa.list_(pa.list_(pa.string()))
# Bytes of grids that are laid out before they are handed on; a larger grid comes alone.
LAID_OUT_BYTES = 1_000_000


def occupancy_batches(batches):
    """mapInArrow body: replace the ``rows`` column by the laid-out ``grid``; every other
    column passes through unchanged.

    Tables are read and laid out one by one and handed on in small batches, so a task's memory depends on its
    largest table and not on how many tables it has.
    """
    for batch in batches:
        tables = batch.column("rows")
        names = [n for n in batch.schema.names if n != "rows"]
        schema = pa.schema([batch.schema.field(n) for n in names] + [pa.field("grid", GRID_TYPE)])
        start, size, grids = 0, 0, []
        for end, table in enumerate(tables, start=1):
            grid = occupancy_grid([[(c["text"], c["colspan"], c["rowspan"]) for c in row] for row in table.as_py()])
            grids.append(pa.array([grid], type=GRID_TYPE))
            size += grids[-1].nbytes
            if size >= LAID_OUT_BYTES or end == len(tables):
                done = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([done.column(n) for n in names] + [pa.concat_arrays(grids)], schema=schema)
                start, size, grids = end, 0, []
