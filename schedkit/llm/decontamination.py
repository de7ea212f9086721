"""Finds passages of benchmark items inside documents, by multi-pattern search.

Every run of ten words of an item is a pattern.  The search is that of Wu and Manber
over words instead of letters: a table says how far the end of a pattern is at least
from the pair of words under the cursor, so most words are never looked at; patterns
that end with that pair are kept together by their first word, and the ones
found there are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedkit.llm.batches import by_size
from schedkit.session import materialize
from schedkit.sources.tables import read_table

# ASCII letters lose their case; all other ASCII characters but digits part words.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))

_FOUND = [T.StructField("n_words", T.LongType()),
          T.StructField("hit_ranges", T.ArrayType(T.LongType())),
          T.StructField("item_ids", T.ArrayType(T.LongType()))]


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and all non-ASCII characters."""
    return (text or b"").translate(_TO_WORDS).split()


class PassageSearch:
    """Search for many word sequences of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[int]], length: int):
        self._length = length
        self._pair = min(2, length)
        self._far = length - self._pair + 1
        self._shift: dict[tuple[bytes, ...], int] = {}
        self._endings: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for words, items in patterns.items():
            for end in range(self._pair, length + 1):
                pair = words[end - self._pair:end]
                self._shift[pair] = min(self._shift.get(pair, self._far), length - end)
            self._endings[words[-self._pair:]][words[0]].append((list(words), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """The end of every occurrence, in order, and the items it belongs to."""
        shift, far, length = self._shift, self._far, self._length
        pairs = list(zip(words, words[1:])) if self._pair == 2 else list(zip(words))
        at, last = length - self._pair, len(pairs)
        while at < last:
            step = shift.get(pairs[at], far)
            if step:
                at += step
                continue
            end = at + self._pair
            for pattern, items in self._endings[pairs[at]].get(words[end - length], ()):
                if words[end - length:end] == pattern:
                    yield end, items
            at += 1


def _searches(items: list[tuple[int | None, str | None]], window: int) -> dict[int, PassageSearch]:
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of((text or "").encode())
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[at:at + length])].add(item_id)
    return {length: PassageSearch(found, length) for length, found in patterns.items()}


def _marked(words: list[bytes], searches: dict[int, PassageSearch],
            ranges: list[int], items: list[int]) -> tuple[list[int], list[int]]:
    """Hit ranges (start, end, start, end, …) and items, with those found before."""
    hits, found = list(zip(ranges[::2], ranges[1::2])), set(items)
    for length, search in searches.items():
        for end, ids in search.find(words):
            hits.append((end - length, end))
            found |= ids
    merged: list[int] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged, sorted(found - {None})


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  shard_bytes: int = 2_000_000) -> DataFrame:
    """``docs`` with n_words, hit_ranges and item_ids.

    An item of ``benchmark`` (item_id, text) is found where ``window`` of its consecutive
    words follow each other in a document's whole text; an item of fewer words is
    found where all of them do.  ``hit_ranges`` lists the start and end (exclusive) of
    each run of words so covered, ``item_ids`` the items in order.  Null and empty texts
    have no words and no hits; an item without an id marks words but is not listed;
    repeated rows count as one item.  Columns of ``docs`` with those three names are replaced.

    Items go to the tasks in shards of about ``shard_bytes`` of text, one pass over the documents for each, one after
    the other, so that a task's tables are bounded whatever the benchmark's size: two megabytes of items take
    about 350 of memory.  What the other passes find is kept by text and handed to the last one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(1, -(-size // shard_bytes))
    found = [f.name for f in _FOUND]
    none = [F.lit(0).cast("long"), *[F.array().cast("array<long>")] * 2]
    marked = docs.drop(*found).select("*", *[c.alias(n) for c, n in zip(none, found)])

    def search(rows: DataFrame, shard: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own])
        return rows.mapInArrow(_mark_with(sent, window), T.StructType([*rows.drop(*found).schema.fields, *_FOUND]))

    if shards > 1:
        texts = marked.select(F.md5("text").alias("text_id"), "text", *found)
        parts = [materialize(
            search(texts, shard).filter(F.size("hit_ranges") > 0).select("text_id", "hit_ranges", "item_ids")
            .dropDuplicates(["text_id"]), "passages-of-a-shard") for shard in range(1, shards)]
        others = materialize(reduce(DataFrame.union, parts).groupBy(F.col("text_id").alias("of")).agg(
            *[F.flatten(F.collect_list(c)).alias(f"other_{c}") for c in found[1:]]), "passages-of-shards")
        marked = (marked.join(others, F.md5("text") == F.col("of"), "left")
                  .select(*[F.col(f"`{c}`") for c in marked.columns[:-2]],
                          *[F.coalesce(f"other_{c}", c).alias(c) for c in found[1:]]))
    return search(marked, 0)


def _mark_with(sent, window: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(sent.value, window)
        for batch in by_size(batches):
            counts, ranges, items = [], [], []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for text, *before in zip(texts, batch.column("hit_ranges").to_pylist(),
                                     batch.column("item_ids").to_pylist()):
                words = words_of(text)
                hit, found = _marked(words, searches, *before)
                counts.append(len(words))
                ranges.append(hit)
                items.append(found)
            kept = [batch.column(i) for i in range(batch.num_columns - len(_FOUND))]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(counts, pa.int64()), pa.array(ranges, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.int64()))], names=batch.schema.names)
    return mark


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages of the ``benchmark`` table,
    how many items they come from, and a digest of those items' ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate(F.transform("hit_ranges", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", covered.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"),
                        (F.size("hit_ranges") > 0).alias("contaminated"))
