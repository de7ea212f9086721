"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors of one label are dealt to blocks of bounded size, and every two blocks meet in one task.
There, each vector of one block is a query: on every one of many random lines, the vectors
of the other block whose projection lies in a window around the query's collide with it.
Close vectors collide on nearly all lines, others seldom; pairs that collide often enough are verified by their
cosine.  The number of collisions asked for follows from the recall wanted.  Pairs never leave the task, only
each vector's number of links and a tree that connects what is linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.llm.components import connected_components
from schedkit.session import materialize
from schedkit.sources.tables import read_table

_QUERIES_AT_ONCE = 512
_VERIFIED_AT_ONCE = 100_000
# Standard deviations that the projections of a close pair differ by with a probability of less than one in a million.
_SURELY_NEAR = 5.0


def collisions_needed(lines: int, window: float, recall: float) -> int:
    """The largest number of collisions that pairs at the limit of closeness still reach with
    probability ``recall``; ``window`` is in standard deviations of their projections' difference."""
    hit = math.erf(window / math.sqrt(2))
    reached = 0.0
    for count in range(lines, 0, -1):
        reached += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if reached >= recall:
            return count
    return 0


def _close_pairs(a: np.ndarray, b: np.ndarray, same: bool, least_cosine: float,
                 lines: int, window: float, recall: float):
    """Index pairs (i, j) of unit vectors whose cosine is at least ``least_cosine``; within one
    block only those with i < j."""
    directions = np.random.default_rng(5).standard_normal((a.shape[1], lines))
    reach = np.float32(window * math.sqrt(2 - 2 * least_cosine))
    needed = collisions_needed(lines, window, recall)
    on_a = (a @ directions).astype(np.float32)
    on_b = (b @ directions).astype(np.float32)
    # Sorted on the first line, what lies near a run of queries is a run of vectors.  It reaches further than a window
    # does, so that a pair which misses here can still collide on the other lines.
    near_enough = np.float32(_SURELY_NEAR * math.sqrt(2 - 2 * least_cosine))
    order_a, order_b = np.argsort(on_a[:, 0]), np.argsort(on_b[:, 0])
    first = on_b[order_b, 0]
    for at in range(0, len(a), _QUERIES_AT_ONCE):
        queries = order_a[at:at + _QUERIES_AT_ONCE]
        low = np.searchsorted(first, on_a[queries[0], 0] - near_enough)
        high = np.searchsorted(first, on_a[queries[-1], 0] + near_enough, side="right")
        near = order_b[low:high]
        counts = np.zeros((len(queries), len(near)), np.uint8)
        for line in range(lines):
            counts += np.abs(on_a[queries, line, None] - on_b[None, near, line]) <= reach
        i, j = np.nonzero(counts >= needed)
        i, j = queries[i], near[j]
        if same:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), _VERIFIED_AT_ONCE):
            x, y = i[start:start + _VERIFIED_AT_ONCE], j[start:start + _VERIFIED_AT_ONCE]
            close = np.einsum("ij,ij->i", a[x], b[y]) >= least_cosine
            yield x[close], y[close]


def _forest(i: np.ndarray, j: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) connect two parts that were apart; updates ``parent``."""
    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    new = np.zeros(len(i), bool)
    for at, (x, y) in enumerate(zip(i.tolist(), j.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            new[at] = True
    return new


def _compare_blocks(least_cosine: float, lines: int, window: float, recall: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        copies = table.column("copies").to_numpy()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(ids), -1).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        blocks = table.column("block").to_numpy()
        low, high = key[2].as_py(), key[3].as_py()
        same = low == high
        a = np.flatnonzero(blocks == low)
        b = a if same else np.flatnonzero(blocks == high)
        links = np.zeros(len(ids), np.int64)
        parent = np.arange(len(ids))
        trees = [np.empty((2, 0), np.int64)]
        if len(a) and len(b):
            for i, j in _close_pairs(vectors[a], vectors[b], same, least_cosine, lines, window, recall):
                i, j = a[i], b[j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                new = _forest(i, j, parent)
                trees.append(np.stack([ids[i[new]], ids[j[new]]]))
        linked = np.flatnonzero(links)
        pairs = np.concatenate(trees, axis=1)
        return pa.table({
            "a": pa.array(np.concatenate([ids[linked], pairs[0]])),
            "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(pairs[1])]),
            "links": pa.array(np.concatenate([links[linked], np.zeros(pairs.shape[1], np.int64)]))})
    return compare


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, lines: int = 24,
                           window: float = 2.5, recall: float = 0.9999,
                           block_rows: int = 2_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``vectors`` has vec_id, embedding and label.  Two vectors of the same label are linked if their
    cosine, in double precision, is at least ``least_cosine``; each such pair is found with a
    probability of ``recall`` or more, and none below is.  A vector that is null, empty, zero or has null or
    non-finite components is linked with nothing, nor is one without a label or one with another
    number of components.  The component is the smallest vec_id that links reach; ``kept``
    marks that vector.  Equal vectors are compared once, for all their copies.

    Every two blocks of a label are compared, so the work grows with the square of a label's
    distinct vectors, in tasks of ``block_rows`` squared pairs that run independently.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce((norm > 0) & (norm < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label", usable.alias("usable"))
    distinct = materialize(
        rows.filter("usable").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    sized = distinct.withColumn("size", F.size("embedding"))
    # A row a label: written, so that Spark knows its size before it plans the join.
    blocks = materialize(sized.groupBy("label", "size").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")), "vector-blocks")
    met = (sized.join(blocks, ["label", "size"])
           .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = materialize(
        met.groupBy("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(_compare_blocks(least_cosine, lines, window, recall), "a long, b long, links long"),
        "vector-links")
    counted = found.filter("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = connected_components(found.filter("b IS NOT NULL"))
    label = materialize(
        distinct.select("label", "embedding", "vec_id", "copies", F.col("vec_id").alias("node"))
        .join(counted, "node", "left").join(grouped, "node", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")), "vector-labels")
    joined = rows.filter("usable").join(label, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
