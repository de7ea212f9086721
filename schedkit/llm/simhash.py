"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two documents are linked when their 64-bit fingerprints differ in few bits.  Of two
fingerprints within ``max_bits``, one half (32 bits) differs in at most half as many.
Every fingerprint therefore emits, for each half, all variants of that half within half
of that number; two close halves meet in a common variant.  Fingerprints that share
a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from schedkit.llm.batches import by_size
from schedkit.llm.components import connected_components
from schedkit.session import materialize
from schedkit.sources.tables import read_table

_SMALL_GROUP = 8


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the hashes of
    the text's word shingles.  Words are parted by ASCII white space and compared
    without ASCII case; a text of fewer words is one shingle, one of none has 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 100_000):
        part = shingles[at:at + 100_000]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(seed)), np.uint64, len(part))
        # One byte a bit, eight of them added at a time; 255 rows cannot overflow a byte.
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0)
        ones += np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document's whole text, the 64 bits as a long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "fingerprint": pa.array(found.view(np.int64))})

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(hashed, "doc_id long, fingerprint long")


def _tree(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all values within ``max_bits`` of each other into the same trees:
    each value is linked once, from the value that first reached it."""
    rest = values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached[-1]) <= max_bits
            start = reached.pop()
            found = rest[near]
            yield np.full(len(found), start), found
            reached.extend(found)
            rest = rest[~near]


def _links_of_groups(max_bits: int):
    """Compares the fingerprints of equal ``variant``; rows come sorted by it."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column("variant").to_numpy()])
                values = np.concatenate(
                    [values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last group may go on in the next batch.
            end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            a, b = _links(keys[:end], values[:end], max_bits)
            keys, values = keys[end:], values[end:]
            if len(a):
                yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})
    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    for step in range(1, _SMALL_GROUP):  # all pairs of the many small groups at once
        a, b = values[:-step], values[step:]
        close = (keys[:-step] == keys[step:]) & small[step:] & (np.bitwise_count(a ^ b) <= max_bits)
        found.append((a[close], b[close]))
    for at in np.flatnonzero(sizes > _SMALL_GROUP).tolist():
        found.extend(_tree(values[starts[at]:starts[at] + sizes[at]], max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints, all truly within ``max_bits``.

    Every two fingerprints within ``max_bits`` are connected by these links, though
    not each pair is listed: of a group in which many are close, a tree is.
    """
    within = -(-(max_bits // 2) // 2)
    masks = [sum(1 << i for i in bits) for n in range(within + 1) for bits in combinations(range(32), n)]
    half = F.explode(F.array(
        (F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))),
        F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 32)))).alias("half")
    variants = (distinct.select("fingerprint", half)
                .select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"), "half")
                .select(F.col("half").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint"))
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(_links_of_groups(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, and the component is
    the smallest doc_id that links reach.  Null, empty and blank texts have
    fingerprint 0 and are linked with each other.  Repeated rows give repeated rows; a
    row without a doc_id belongs to its component but never names it.
    """
    hashed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "distinct-fingerprints")
    grouped = connected_components(close_fingerprints(distinct, max_bits))
    member = materialize(
        distinct.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint"), "members")
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = member.join(named, "component").select("fingerprint", "component_id")
    label = materialize(
        distinct.join(linked, "fingerprint", "left")
        .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "labels")
    return hashed.join(label, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
