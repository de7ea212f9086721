"""Fill-down: the bucketed carry equals the single-window carry and a brute-force loop."""

import random

from pyspark.sql import functions as F

from schedkit.operators.carry import carry_forward, range_buckets


def _brute(rows):
    """Latest non-NULL value at or before each row per partition; tied keys see the
    largest observation among the tied rows."""
    out = {}
    by_part = {}
    for r in rows:
        by_part.setdefault(r[0], []).append(r)
    for part, items in by_part.items():
        items.sort(key=lambda r: (r[1], r[2]))
        for r in items:
            seen = [x for x in items if (x[1], x[2]) <= (r[1], r[2]) and x[3] is not None]
            out[r[4]] = max(seen, key=lambda x: (x[1], x[2], x[3]))[3] if seen else None
    return out


def _rows():
    rng = random.Random(7)
    rows = []
    for rid in range(400):
        part = rng.choice(["a", "b", "c"])
        # Few distinct keys so ties occur; values are often NULL.
        k1 = rng.randint(0, 30)
        k2 = rng.randint(0, 3)
        v = rng.choice([None, None, None, rng.randint(0, 99)])
        rows.append((part, k1, k2, v, rid))
    # A partition with no observation at all and one with a single row.
    rows += [("empty", 1, 1, None, 1000), ("empty", 2, 1, None, 1001), ("one", 5, 5, 3, 1002)]
    return rows


def test_bucketed_equals_global_equals_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p string, k1 int, k2 int, v int, rid int")
    want = _brute(rows)
    single = carry_forward(df, {"c": F.col("v")}, order=["k1", "k2"], partition=["p"])
    bucketed = carry_forward(df.withColumn("b", (F.col("k1") / 7).cast("int")),
                             {"c": F.col("v")}, order=["k1", "k2"], partition=["p"], bucket="b")
    for result in (single, bucketed):
        got = {r["rid"]: r["c"] for r in result.select("rid", "c").collect()}
        assert got == want


def test_range_buckets_are_monotone_in_the_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p string, k1 int, k2 int, v int, rid int")
    ranged = range_buckets(df, ["k1", "k2", "rid"], 5)
    spans = (ranged.groupBy("bucket")
             .agg(F.min(F.struct("k1", "k2", "rid")).alias("lo"),
                  F.max(F.struct("k1", "k2", "rid")).alias("hi"))
             .orderBy("bucket").collect())
    for left, right in zip(spans, spans[1:]):
        assert tuple(left["hi"]) < tuple(right["lo"])
    assert ranged.count() == len(rows)


def test_struct_observation_lets_a_null_name_replace_an_earlier_one(spark):
    # A qualifying line with a NULL text resets the carried name to NULL.
    rows = [(1, True, "first"), (2, False, None), (3, True, None), (4, False, None)]
    df = spark.createDataFrame(rows, "k int, flag boolean, name string")
    out = carry_forward(df, {"c": F.when(F.col("flag"), F.struct(F.col("name").alias("v")))},
                        order=["k"])
    got = [r["c"]["v"] if r["c"] else None
           for r in out.orderBy("k").select("c").collect()]
    assert got == ["first", "first", None, None]


def test_bucketed_plan_has_no_single_partition_exchange_over_rows(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("v"))
    ranged = range_buckets(df, ["k"], 4)
    out = carry_forward(ranged, {"c": F.when(F.col("v") == 0, F.col("k"))}, order=["k"],
                        bucket="bucket")
    plan = out._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The window over the rows is partitioned by bucket; the only window
    # without partitioning runs over the one-row-per-bucket summary.
    assert any("max(" in line and "windowspecdefinition(bucket" in line for line in windows)
    assert plan.count("SinglePartition") == 1


def test_buckets_hold_when_no_shuffle_is_reused(spark):
    """Range limits are sampled on every run; the buckets of one carry must still agree."""
    rows = spark.range(4_000_000).select(
        (F.col("id") * 7_919 % 4_000_037).alias("rid"),
        F.when(F.col("id") % 50 == 0, F.col("id")).alias("v"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranged = range_buckets(rows, ["rid"], 16)
        bucketed = carry_forward(ranged, {"c": F.col("v")}, order=["rid"], bucket="bucket")
        single = carry_forward(rows, {"s": F.col("v")}, order=["rid"])
        joined = bucketed.select("rid", "c").join(single.select("rid", "s"), "rid")
        assert joined.agg(F.count("*"), F.count_if(~F.col("c").eqNullSafe(F.col("s")))).first()[:] == (4_000_000, 0)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
