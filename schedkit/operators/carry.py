"""Last observation carried forward (fill-down) without a single-task bottleneck.

``carry_forward`` gives, for every row, the latest non-NULL observation at or
before it in a given order.  A plain window without ``partitionBy`` would send
every row to one task.  The bucketed form splits the order into buckets that
are contiguous in that order (chapters of an edition, ranges of a time line):

1. local carry inside each bucket - a window partitioned by the bucket;
2. the last observation of each bucket - an aggregation with one row per
   bucket;
3. the carry across buckets - a window over those one-row-per-bucket
   summaries, start to the previous bucket;
4. ``coalesce(local, carried-in)`` after joining the small summary back.

Observations are compared as ``struct(order..., value)`` over a RANGE frame,
so the latest wins even when the carried value itself is a struct holding
NULL, and rows that tie in the order all see the same value (the largest
observation among the tied rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.session import materialize


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def carry_forward(df: DataFrame, values: dict[str, Column], order: list[str],
                  partition: list[str] | tuple = (), bucket: str | None = None) -> DataFrame:
    """Add one column per entry of ``values``: the latest non-NULL value at or before
    each row, ordered by ``order`` (unique within ``partition``), reset per ``partition``.

    ``bucket`` names a column that is monotone in ``order`` within a partition;
    without it the carry is a single window over each partition.
    """
    order = _names(order)
    partition = _names(partition)
    staged = df.withColumns({f"__obs_{k}": v for k, v in values.items()})
    order_struct = [F.col(c) for c in order]

    def latest(k: str) -> Column:
        return F.max(F.when(F.col(f"__obs_{k}").isNotNull(),
                            F.struct(*order_struct, F.col(f"__obs_{k}").alias("v"))))

    if bucket is None:
        w = (Window.partitionBy(*partition).orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        out = staged.withColumns({k: latest(k).over(w)["v"] for k in values})
        return out.drop(*[f"__obs_{k}" for k in values])

    keys = partition + [bucket]
    local_w = (Window.partitionBy(*keys).orderBy(*order)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumns({f"__loc_{k}": latest(k).over(local_w)["v"] for k in values})
    summary = staged.groupBy(*keys).agg(*[latest(k).alias(f"__last_{k}") for k in values])
    carry_w = (Window.partitionBy(*partition).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, *[
        F.last(F.col(f"__last_{k}.v"), ignorenulls=True).over(carry_w).alias(f"__in_{k}")
        for k in values])
    joined = local.join(carried, keys, "left")
    out = joined.withColumns({k: F.coalesce(F.col(f"__loc_{k}"), F.col(f"__in_{k}"))
                              for k in values})
    return out.drop(*[f"__{p}_{k}" for k in values for p in ("obs", "loc", "in")])


def range_buckets(df: DataFrame, order: list[str], n_buckets: int,
                  name: str = "bucket") -> DataFrame:
    """Add a bucket number that is monotone in ``order`` and balanced in size.

    Range partitioning samples the order key to cut it into ``n_buckets``
    ranges of similar row counts, ties broken by the full key, so one busy
    period cannot make one bucket hold most rows.  The partition number of
    that range partitioning is the bucket; an explicit partition count keeps
    adaptive execution from merging ranges.

    The limits of the ranges are sampled anew whenever the plan runs, so the
    numbered rows are written once and every reader sees the same buckets.
    """
    ranged = (df.repartitionByRange(n_buckets, *[F.col(c).asc_nulls_first() for c in order])
              .withColumn(name, F.spark_partition_id()))
    return materialize(ranged, "range-buckets")
