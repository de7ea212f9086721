"""Row numbers in a given order without a single-task bottleneck.

``row_number`` over a whole table, or over a group that holds most of it, runs in one task.  Here the
rows are cut into ranges of similar size, each range is sorted and counted on its own, and every range
is told how many rows come before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.session import materialize

# ``monotonically_increasing_id`` counts the rows of a partition in its lower bits.
_PARTITION_BITS = 33


def with_row_number(df: DataFrame, order: list[str | Column], name: str = "number",
                    group: list[str] | tuple = (), ranges: int | None = None) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, as the bigint column ``name``.

    With ``group`` (column names) every group is numbered on its own; NULLs form one group.  The result equals
    ``row_number``; rows that tie in the whole order get their numbers in any order, and may be split between
    ranges.  The sorted rows are written once, because limits of ranges are sampled anew on every run.
    ``ranges`` defaults to the session's number of shuffle partitions.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c).asc_nulls_first() for c in group], *[F.col(c) if isinstance(c, str) else c for c in order],
            F.col("__tie")]
    placed = (df.withColumn("__tie", F.monotonically_increasing_id())
              .repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).drop("__tie")
              .withColumn("__at", F.monotonically_increasing_id()))
    rows = materialize(placed, "ordered-rows").withColumn("__range", F.shiftright("__at", _PARTITION_BITS))
    # One row for every range, and one more for every group that begins inside a range.
    before = Window.partitionBy(*group or [F.lit(0)]).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    spans = materialize(
        rows.groupBy("__range", *group).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first") + 1)
        .select(F.col("__range").alias("__of"), *[F.col(c).alias(f"__of_{c}") for c in group], "__offset"),
        "range-offsets")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in group],
                  F.col("__range") == F.col("__of"))
    return (rows.join(spans, same).withColumn(name, F.col("__at") + F.col("__offset"))
            .select(*df.columns, name))
