"""Passages that occur more than once in a corpus, by a sparse suffix array.

Of all places in the texts only some are kept, chosen by content: in every run of ``passage_words`` words, the
short word sequence with the smallest hash.  A passage that occurs twice therefore has kept places at the same
words in both.  The kept places are sorted by the words that follow; neighbours in that order share the most, and
are compared word by word to the right and to the left.  Where enough words agree, the passage is repeated.
A place whose short sequence stands at more places than its neighbours is compared with the others by hashes of all
runs of ``passage_words`` words around it: a run whose hash occurs twice is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from schedkit.llm.batches import by_size
from schedkit.session import materialize
from schedkit.sources.tables import read_table

SEED_WORDS = 16
_NEIGHBOURS = 3
_PLACES = "seed long, ahead binary, behind binary, doc_id long, place int"
_ORDER = ["seed", "ahead", "behind", "doc_id", "place"]
_WORD_BYTES = 3
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(count, number, np.uint64) for number in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and which text it is in."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    bounds = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    values = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, values), np.uint64, len(values))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes = coded.indices.to_numpy()
    real = np.array([len(v) > 0 for v in values], bool)[codes] if len(values) else np.empty(0, bool)
    return hashes[codes][real], text[real]


def kept_places(text: np.ndarray, hashes: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest of the word sequences in each run of ``passage_words`` words starts, the
    last of equal ones; and the hashes of these sequences."""
    none = np.empty(0, np.int64), np.empty(0, np.uint64)
    if len(hashes) < passage_words:
        return none
    up, down = _powers(1 << int(len(hashes)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
    seeds = (sums[SEED_WORDS:] - sums[:-SEED_WORDS]) * down[:len(hashes) - SEED_WORDS + 1]
    rank = (seeds ^ seeds >> np.uint64(31)) * np.uint64(_BASE)
    # The smallest of 1, 2, 4, … sequences from each place on, then of all in a run.
    wanted = passage_words - SEED_WORDS + 1
    best, span = np.arange(len(seeds)), 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = best[:-step], best[step:]
        best = np.where(rank[left] < rank[right], left, right)
        span += step
    inside = text[:len(best)] == text[passage_words - 1:passage_words - 1 + len(best)]
    places = np.unique(best[inside])
    return places, seeds[places]


def _around(short: np.ndarray, text: np.ndarray, places: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Short hashes of the words at ``steps`` from each place; 0 outside of its text."""
    at = places[:, None] + steps
    inside = (at >= 0) & (at < len(short))
    at = np.where(inside, at, 0)
    return np.where(inside & (text[at] == text[places][:, None]), short[at], 0).astype(">u4")


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row's numbers in ``_WORD_BYTES`` bytes each, so that rows sort as their numbers do."""
    width = rows.shape[1] * _WORD_BYTES
    bounds = (np.arange(len(rows) + 1) * width).astype(np.int32)
    low = rows.view(np.uint8).reshape(*rows.shape, 4)[:, :, 4 - _WORD_BYTES:]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(low.tobytes())])


def _unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    low = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width, _WORD_BYTES)
    whole = np.zeros((len(low), width, 4), np.uint8)
    whole[:, :, 4 - _WORD_BYTES:] = low
    return whole.view(">u4")[:, :, 0].astype(np.uint32)


def _select(passage_words: int):
    reach = passage_words - SEED_WORDS

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most_bytes=4_000_000):
            hashes, text = _word_hashes(batch.column("text"))
            places, seeds = kept_places(text, hashes, passage_words)
            first = np.searchsorted(text, text[places])
            short = np.maximum(hashes >> np.uint64(64 - 8 * _WORD_BYTES), np.uint64(1)).astype(np.uint32)
            yield pa.record_batch({
                "seed": pa.array(seeds.view(np.int64)),
                "ahead": _packed(_around(short, text, places, SEED_WORDS + np.arange(reach))),
                "behind": _packed(_around(short, text, places, -1 - np.arange(reach))),
                "doc_id": batch.column("doc_id").take(pa.array(text[places])),
                "place": pa.array((places - first).astype(np.int32))})
    return select


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the first words of each row agree."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def _extended(seed: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted places, how far a repeated passage reaches behind and ahead of it
    (-1 if there is none): the furthest that one of the next neighbours on either side allows."""
    reach = ahead.shape[1]
    left, right = np.full(len(seed), -1), np.full(len(seed), -1)
    for step in range(1, _NEIGHBOURS + 1):
        pairs = np.flatnonzero(seed[:-step] == seed[step:])
        after = _agreeing(ahead[pairs], ahead[pairs + step])
        before = _agreeing(behind[pairs], behind[pairs + step])
        long = after + before >= reach
        for at in (pairs[long], pairs[long] + step):  # no place twice in one of them
            left[at] = np.maximum(left[at], before[long])
            right[at] = np.maximum(right[at], after[long])
    return left, right


def _beyond_neighbours(seed: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Which of the sorted places have the same seed as one further away than the neighbours.  Of places
    with the same words all around, which their neighbours settle, the first stands for all."""
    far = _NEIGHBOURS + 1
    found = np.zeros(len(seed), bool)
    same = seed[:-far] == seed[far:]
    found[:-far] |= same
    found[far:] |= same
    return found & ~_as_before(seed, ahead, behind)


def _as_before(seed: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Which places have the same words all around as the one before."""
    same = (seed[1:] == seed[:-1]) & (ahead[1:] == ahead[:-1]).all(1) & (behind[1:] == behind[:-1]).all(1)
    return np.concatenate([np.zeros(min(len(seed), 1), bool), same])


def _compare(passage_words: int):
    """Repeated passages (doc_id, start, end) around the sorted places of a task, as far as neighbours show
    them; and, as they are, the places still to be compared with others.  These include the
    first and last places of the task, whose neighbours may be in another one."""
    reach, far = passage_words - SEED_WORDS, _NEIGHBOURS + 1

    def judged(table: pa.Table, start: int, end: int, opening: int) -> Iterator[pa.RecordBatch]:
        """Ranges around all places of ``table``; of those from ``start`` to ``end``, the ones to be
        compared further, with all before ``opening``."""
        seed = table.column("seed").to_numpy()
        ahead, behind = (_unpacked(table.column(c), reach) for c in ("ahead", "behind"))
        left, right = _extended(seed, ahead, behind)
        rows = np.flatnonzero(left >= 0)
        place = table.column("place").to_numpy()[rows]
        yield pa.record_batch(
            [*(pa.nulls(len(rows), table.schema.field(c).type) for c in _ORDER[:3]),
             _whole(table.column("doc_id").take(pa.array(rows))), pa.nulls(len(rows), pa.int32()),
             pa.array((place - left[rows]).astype(np.int32)),
             pa.array((place + SEED_WORDS + right[rows]).astype(np.int32))], names=[*_ORDER, "start", "end"])
        further = _beyond_neighbours(seed, ahead, behind)
        further[:opening] = True
        if end == len(seed):
            further[-far:] = True
        rest = table.take(pa.array(start + np.flatnonzero(further[start:end])))
        nothing = pa.nulls(rest.num_rows, pa.int32())
        yield pa.record_batch([*map(_whole, rest.columns), nothing, nothing], names=[*_ORDER, "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: pa.Table | None = None
        start, dropped = 0, 0
        for batch in batches:
            part = pa.Table.from_batches([batch])
            table = part if table is None else pa.concat_tables([table, part])
            end = table.num_rows - far  # the places after it still lack neighbours
            if end > start:
                yield from judged(table, start, end, max(far - dropped, 0))
                kept = max(end - far, 0)
                table, start, dropped = table.slice(kept), end - kept, dropped + kept
        if table is not None and table.num_rows:
            yield from judged(table, start, table.num_rows, max(far - dropped, 0))
    return compare


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks else pa.array([], column.type)


def _runs(passage_words: int):
    """(run, doc_id, start): a hash of every run of ``passage_words`` words that holds the place's seed.  It
    depends on where in the run the seed is, so no run of a text meets itself."""
    reach = passage_words - SEED_WORDS
    factors = np.random.default_rng(3).integers(0, 1 << 64, (3, reach + 1), np.uint64) | np.uint64(1)

    def sums(words: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Hashes of the first 0, 1, … of the words."""
        return np.concatenate([np.zeros((len(words), 1), np.uint64), np.cumsum(words * by[:-1], axis=1)], axis=1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            ahead, behind = (_unpacked(table.column(c), reach) for c in ("ahead", "behind"))
            seed = table.column("seed").to_numpy().view(np.uint64) * np.uint64(_BASE)
            # Column k: k words before the seed, the others after it.
            hashes = sums(behind, factors[0]) + sums(ahead, factors[1])[:, ::-1] + factors[2] + seed[:, None]
            there = np.ones((len(seed), 1), bool)
            inside = np.hstack([there, behind > 0]) & np.hstack([there, ahead > 0])[:, ::-1]
            row, before = np.nonzero(inside)
            yield pa.record_batch({
                "run": pa.array(hashes[inside].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": pa.array((table.column("place").to_numpy()[row] - before).astype(np.int32))})
    return runs


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the sorted runs of a task those that equal the one before or after, without their hash; and the
    first and the last run with it, to be compared with those of other tasks."""
    def edge(table: pa.Table) -> pa.RecordBatch:
        return pa.record_batch([*map(_whole, table.columns)], names=table.column_names)

    last, count = None, 0
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            if last is None:
                yield edge(table.slice(0, 1))
            else:
                table = pa.concat_tables([last, table])
            run = table.column("run").to_numpy()
            same = np.concatenate([[False], run[1:] == run[:-1], [False]])
            equal = table.take(pa.array(np.flatnonzero(same[1:] | same[:-1])))
            yield edge(equal.set_column(0, "run", pa.nulls(equal.num_rows, pa.int64())))
            last, count = table.slice(table.num_rows - 1), count + batch.num_rows
    if count > 1:
        yield edge(last)


def _repeated_runs(places: DataFrame, passage_words: int) -> DataFrame:
    """(doc_id, start, end) of the runs of words around ``places`` that occur more than once.  They are sorted
    rather than grouped, so that a run which very many documents share is split between tasks."""
    order = ["run", "doc_id", "start"]
    schema = "run long, doc_id long, start int"
    found = materialize(places.mapInArrow(_runs(passage_words), schema).repartitionByRange(*order)
                        .sortWithinPartitions(*order).mapInArrow(_equal_runs, schema), "repeated-runs")
    # Two runs of each task.
    across = (found.filter("run IS NOT NULL").withColumn("n", F.count("*").over(Window.partitionBy("run")))
              .filter("n > 1"))
    return (found.filter("run IS NULL").select("doc_id", "start").unionByName(across.select("doc_id", "start"))
            .withColumn("end", F.col("start") + passage_words))


def repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """(doc_id, n_repeated, passages) of the documents that hold a repeated passage.

    ``docs`` has doc_id and text; other columns are not read.  A passage is repeated if its ``passage_words`` or
    more words, parted by white space, follow each other in the same way at another place, in another document or in the
    same one.  ``passages`` lists the start and end (exclusive) of each, in words, overlapping ones joined;
    ``n_repeated`` is the number of words in them.  Null, empty and shorter texts have none.  Rows of equal
    doc_id are reported together; rows without one as the doc_id null.

    Sorting splits places with the same words between tasks, so a passage that very many documents share
    is compared by many tasks.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    places = narrow.mapInArrow(_select(passage_words), _PLACES)
    found = materialize(
        places.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
        .mapInArrow(_compare(passage_words), f"{_PLACES}, start int, end int"), "repeated-passages")
    further = _repeated_runs(found.filter("place IS NOT NULL").select(*_ORDER), passage_words)
    return _joined(found.filter("start IS NOT NULL").select("doc_id", "start", "end").unionByName(further))


def _joined(ranges: DataFrame) -> DataFrame:
    """Ranges of each document, with those that touch or overlap made one."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.distinct()
            .withColumn("apart", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("number", F.sum("apart").over(by_start))
            .groupBy("doc_id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.sum(F.col("end") - F.col("start")).alias("n_repeated"),
                                   F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages")))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that the ``documents`` table repeats."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
