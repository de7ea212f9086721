"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension (BOND).

For an anchor, the vectors of a batch are read column by column, the anchor's largest components first.
After every few columns, the smallest and largest values of the columns not yet read bound what each
candidate can still score; those that can no longer enter a result are dropped, and only the last ones are
scored in full.  Scores are integer inner products, so they are exact and ties are real ties.

Anchors are the stated queries: blocks of them are dealt to tasks, each of which streams a stretch of all vectors past
its block and keeps only the best so far, which also drops later candidates sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.session import materialize

_COLUMNS_AT_ONCE = 16
_FOUND = "anchor_id long, target int, vec_id long, score long"


def _integers(batch: pa.RecordBatch, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer components, a row for every dimension, by the vectors' length."""
    column = batch.column("embedding")
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts, out = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1], {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        values = flat[starts[rows][:, None] + np.arange(size)]
        out[int(size)] = rows, np.floor(values.astype(np.float64) * scale).T
    return out


class _Best:
    """The best few (score, vec_id) of one result: highest score first, ties to the smaller id."""

    def __init__(self, low: int | None, high: int | None, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """What a candidate must score at least to enter."""
        bar = -np.inf if self.low is None else self.low
        return max(bar, self.scores[-1]) if len(self.scores) == self.most else bar

    @property
    def greatest(self) -> float:
        return np.inf if self.high is None else self.high

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.greatest)
        scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


def scan(anchor: np.ndarray, columns: np.ndarray, ids: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
         results: list[_Best]) -> None:
    """Adds to ``results`` what the vectors ``columns`` (a row for every dimension) give for ``anchor``.

    ``lowest`` and ``highest`` bound each dimension's values.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.sort(np.stack([weights * lowest[order], weights * highest[order]]), axis=0)
    # What the dimensions from each place on can add, at least and at most.
    least, most = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in ends)
    alive, scores = None, np.zeros(columns.shape[1], columns.dtype)
    for at in range(0, len(order), _COLUMNS_AT_ONCE):
        read = order[at:at + _COLUMNS_AT_ONCE]
        part = columns[read] if alive is None else columns[read[:, None], alive]
        scores = scores + weights[at:at + _COLUMNS_AT_ONCE] @ part
        done = min(at + _COLUMNS_AT_ONCE, len(order))
        needed = np.zeros(len(scores), bool)
        for result in results:
            bar = result.least
            inside = scores + least[done]
            if result.high is None and len(inside) > result.most:
                # As many as wanted are sure to score this much.
                bar = max(bar, np.partition(inside, -result.most)[-result.most])
            needed |= (scores + most[done] >= bar) & (inside <= result.greatest)
        alive = np.flatnonzero(needed) if alive is None else alive[needed]
        scores = scores[needed]
        if not len(alive):
            return
    found = scores.astype(np.int64)
    for result in results:
        result.add(found, ids if alive is None else ids[alive])


def _exact_type(anchors: np.ndarray, columns: np.ndarray) -> type:
    """The quickest number type in which every partial score is exact."""
    largest = np.abs(anchors).max(initial=0) * np.abs(columns).max(initial=0) * max(len(columns), 1)
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


def _search(scale: float, most: int, same_label: bool):
    """For every anchor and each of its score ranges, the best ``most`` vectors of its own label, or of others.

    Batches hold the vectors of one block of anchors first (``target`` not null), then all others.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = []
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
            ranges = batch.column("ranges")
            is_anchor = ranges.is_valid().to_numpy(zero_copy_only=False)
            for size, (rows, columns) in _integers(batch, scale).items():
                for i in np.flatnonzero(is_anchor[rows]):
                    results = [_Best(r["low"], r["high"], most) for r in ranges[int(rows[i])].as_py()]
                    anchors.append((size, ids[rows[i]], labels[rows[i]], columns[:, i], results))
                others = np.flatnonzero(~is_anchor[rows])
                meet = [a for a in anchors if a[0] == size]
                if not len(others) or not meet:
                    continue
                # By label, so that an anchor's own label is one stretch.
                others = others[np.argsort(labels[rows[others]], kind="stable")]
                columns, at = columns[:, others], rows[others]
                kind = _exact_type(np.stack([a[3] for a in meet]), columns)
                columns = np.ascontiguousarray(columns.astype(kind))
                lowest, highest = columns.min(axis=1), columns.max(axis=1)
                for _, vec_id, label, anchor, results in meet:
                    start, end = (int(np.searchsorted(labels[at], label, side)) for side in ("left", "right"))
                    for low, high in [(start, end)] if same_label else [(0, start), (end, len(at))]:
                        if low == high:
                            continue
                        part, part_ids = columns[:, low:high], ids[at[low:high]]
                        if same_label:
                            other = part_ids != vec_id
                            if not other.all():
                                part, part_ids = part[:, other], part_ids[other]
                        scan(anchor.astype(kind), part, part_ids, lowest, highest, results)
        for _, vec_id, _, _, results in anchors:
            sizes = [len(r.ids) for r in results]
            if sum(sizes):
                yield pa.record_batch({
                    "anchor_id": pa.array(np.full(sum(sizes), vec_id)),
                    "target": pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()),
                    "vec_id": pa.array(np.concatenate([r.ids for r in results])),
                    "score": pa.array(np.concatenate([r.scores for r in results]))})
    return search


def _meet(anchors: DataFrame, n_anchors: int, vectors: DataFrame, n_vectors: int, search, most: int, name: str,
          anchors_at_once: int, vectors_at_once: int) -> DataFrame:
    """The best ``most`` of what ``search`` finds: (anchor_id, target, vec_id, score, rank).

    Every block of anchors meets every stretch of vectors in a task of its own.  There are few stretches if there are many
    blocks, so that little is found more than once.
    """
    blocks = -(-n_anchors // anchors_at_once)
    tasks = 2 * anchors.sparkSession.sparkContext.defaultParallelism
    stretches = max(-(-n_vectors // vectors_at_once), -(-tasks // max(blocks, 1)))
    if not n_anchors:
        blocks = stretches = 1

    def dealt(rows: DataFrame, own: int, others: int, task) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("vec_id", "label", "embedding", "ranges", place.alias("own"), other.alias("other")).select(
            "vec_id", "label", "embedding", "ranges", task(F.col("own"), F.col("other")).alias("task"))

    def at(block: Column, stretch: Column) -> Column:
        return block * stretches + stretch

    met = dealt(anchors, blocks, stretches, at).unionByName(
        dealt(vectors.withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType)), stretches, blocks,
              lambda stretch, block: at(block, stretch)))
    found = (met.repartitionById(blocks * stretches, F.col("task"))
             .sortWithinPartitions(F.col("ranges").isNull()).drop("task").mapInArrow(search, _FOUND))
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return materialize(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most), name)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: float = 256.0,
                   anchors_at_once: int = 16_384, vectors_at_once: int = 1 << 22) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them.  Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of these integers, which must fit 64 bits.  An anchor's positives
    are the ``positives`` other vectors of its label with the highest scores.  For each of them, the negatives are
    the best ``negatives`` vectors of other labels that score between ``least_percent`` and ``most_percent`` of the
    positive's score.  Ties go to the smaller vec_id; a rank counts from 1.  A positive without such vectors has no rows.

    Vectors without id or label, null ones and those with null or non-finite components take no part; vectors
    meet only others with as many components.  Of rows that share a vec_id one counts, the smallest by label and
    components.  Anchors are compared with all vectors, so work grows with both numbers; a task holds
    ``anchors_at_once`` anchors at most and streams up to about ``vectors_at_once`` vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = materialize(
        usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct("label", "embedding")).alias("v"))
        .select("vec_id", "v.*"), "usable-vectors")
    anchors = rows.filter(is_anchor)
    n_anchors, n_vectors = anchors.count(), rows.count()
    open_range = F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    near = _meet(anchors.withColumn("ranges", F.array(open_range)), n_anchors, rows, n_vectors,
                 _search(scale, positives, True), positives, "positives", anchors_at_once, vectors_at_once)
    # Percentages of whole scores, rounded inwards; a negative score has an empty range.
    low = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    high = F.floor(F.col("score") * most_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), low.alias("low"), high.alias("high")))).alias("ranges"))
    far = _meet(anchors.join(wanted, "vec_id"), n_anchors, rows, n_vectors, _search(scale, negatives, False), negatives,
                "negatives", anchors_at_once, vectors_at_once)
    of = near.select("anchor_id", (F.col("rank") - 1).alias("target"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return far.join(of, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
