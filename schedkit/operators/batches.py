"""Small helpers for steps that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text",
            most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``most_bytes`` at most, so that
    what a step computes for a batch stays small; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // most_bytes
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
