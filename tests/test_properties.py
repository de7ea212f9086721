"""Properties that hold for any input: padding, prefixes, span layout, carry."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schedkit.functions import codes as fc
from schedkit.operators import grid_expand
from schedkit.operators.carry import carry_forward

codes = st.text(alphabet="0123456789.*- ", max_size=14)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(codes, min_size=1, max_size=30))
def test_padding_and_prefixes(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select(
        "s", fc.clean_code("s").alias("c"),
        fc.pad_code(fc.clean_code("s")).alias("p")).select(
        "c", "p", fc.code_prefix("p", 4).alias("h"), fc.code_prefix("p", 3).alias("s5"),
        fc.code_prefix("p", 2).alias("s6")).collect()
    for r in out:
        assert len(r["p"]) >= 8 and r["p"].startswith(r["c"])
        assert r["s6"].startswith(r["s5"]) and r["s5"].startswith(r["h"])


cells = st.tuples(st.text(alphabet="abc", min_size=1, max_size=2),
                  st.integers(min_value=1, max_value=3), st.integers(min_value=1, max_value=4))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(cells, max_size=4), min_size=1, max_size=6))
def test_span_layout_keeps_rows_and_is_rectangular(rows):
    grid = grid_expand.occupancy_grid(rows)
    assert len(grid) == len(rows)
    assert len({len(r) for r in grid}) <= 1
    # The first row has no spans from above: its cells fill exactly their colspans.
    assert sum(1 for v in grid[0] if v is not None) == sum(c[1] for c in rows[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=40))
def test_carry_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "rid int, k int, v int")
    once = carry_forward(df, {"c": F.col("v")}, order=["k", "rid"])
    twice = carry_forward(once.drop("v").withColumnRenamed("c", "v"), {"c": F.col("v")},
                          order=["k", "rid"])
    first = {r["rid"]: r["c"] for r in once.collect()}
    second = {r["rid"]: r["c"] for r in twice.collect()}
    assert first == second
    # A carried value is never NULL after the first observation.
    ordered = sorted((k, rid) for rid, (k, _) in enumerate(rows))
    seen = False
    for k, rid in ordered:
        seen = seen or rows[rid][1] is not None
        assert (first[rid] is not None) == seen
