"""Distributed row numbers against the same numbers counted in a loop."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schedkit.operators.numbering import with_row_number


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Half of all rows are of one group, and values repeat and are missing.
    return [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(400)]), i) for i in range(3000)]


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_numbers_equal_a_plain_count(spark, rows, ranges):
    table = spark.createDataFrame(rows, "team string, value int, id int")
    got = with_row_number(table, [F.col("value").asc_nulls_last(), "id"], "place", ["team"], ranges).collect()
    seen, want = Counter(), {}
    for team, value, i in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2])):
        seen[team] += 1
        want[i] = seen[team]
    assert {r.id: r.place for r in got} == want and len(got) == len(rows)


def test_tied_rows_all_get_a_number(spark):
    table = spark.createDataFrame([("x",)] * 500 + [("w",)], "value string")
    got = with_row_number(table, ["value"], ranges=8)
    assert sorted(r.number for r in got.collect()) == list(range(1, 502))
    assert got.filter("value = 'w'").first().number == 1
    assert got.columns == ["value", "number"]


def test_no_rows(spark):
    assert with_row_number(spark.createDataFrame([], "value int"), ["value"]).collect() == []


def test_no_window_sees_all_rows(spark):
    table = spark.range(10_000).withColumn("value", F.pmod(F.xxhash64("id"), F.lit(97)))
    plan = with_row_number(table, ["value"], ranges=16)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
