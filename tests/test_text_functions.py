"""Column functions for text: each case is a small row built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from schedkit.functions import text as ft


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_trim_ws_strips_tabs_and_line_breaks_but_keeps_no_break_space(spark):
    got = _apply(spark, ft.trim_ws, [" a ", "\t\r\na b\n", " x ", "", None, "  "])
    assert got == ["a", "a b", " x ", "", None, ""]


def test_sentence_case_lowers_the_rest_not_per_word(spark):
    got = _apply(spark, ft.sentence_case, ["live HORSES", "éCLAIR", "a", "", None, "1ST Item"])
    assert got == ["Live horses", "Éclair", "A", "", None, "1st item"]


def test_strip_dashes_drops_one_run_only(spark):
    got = _apply(spark, ft.strip_dashes,
                 ["- - Foo", "---", "", "- a\nb", "-- Bar", "Plain", None, "  -\tx"])
    assert got == ["- Foo", "-", "", "a\nb", "Bar", "Plain", None, "x"]


def test_strip_colon_needs_a_character_before_and_ends_at_the_very_end(spark):
    got = _apply(spark, ft.strip_colon, ["abc:", "abc:\n", ":", "a:b:", "", None, "x\n:"])
    assert got == ["abc", "abc:\n", ":", "a:b", "", None, "x\n"]


def test_collapse_ws(spark):
    got = _apply(spark, ft.collapse_ws, ["a  b", "a\n\tb", " x ", "a  b", None])
    assert got == ["a b", "a b", " x ", "a  b", None]


def test_clean_goods_order_of_steps(spark):
    got = _apply(spark, ft.clean_goods,
                 ["-- LIVE  horses:", "- - Foo", "abc:\n", "---", "", None,
                  "--- Pure-bred\nbreeding animals:", "- Café &  crème"])
    assert got == ["Live horses", "- foo", "Abc: ", "-", "", None,
                   "Pure-bred breeding animals", "Café & crème"]


@pytest.mark.parametrize("text, expected", [
    ("Chapter 5 Fish", "5 Fish"),
    ("See Chapter 12 and Chapter 13", "See 12 and Chapter 13"),
    ("Chapter\n7", "7"),
    ("No label", "No label"),
    ("", ""),
    (None, None),
])
def test_sub_first_replaces_only_the_first_match(spark, text, expected):
    got = _apply(spark, lambda c: ft.sub_first(c, r"Chapter\W*(\w+)", "$1"), [text])
    assert got == [expected]


def test_cap_words(spark):
    values = ["live-horses", "aBC dEF", "a,", "", None, "écus d'or"]
    assert _apply(spark, ft.cap_words, values) == [
        "Live Horses", "ABC DEF", "A", "", None, "Écus D Or"]
    strict = _apply(spark, lambda c: ft.cap_words(c, strict=True), values)
    assert strict == ["Live Horses", "Abc Def", "A", "", None, "Écus D Or"]
