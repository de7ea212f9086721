"""Code cleaning, padding, prefixes, levels and numerals."""

import pytest
from pyspark.sql import functions as F

from schedkit.functions import codes as fc


def _apply(spark, fn, values, ddl="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, s {ddl}")
    return [r["out"] for r in df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()]


def test_clean_code_removes_every_non_word_character(spark):
    got = _apply(spark, fc.clean_code, ["0101.21.00*", " 0101 ", "", None, "01 01", "ab_1é"])
    assert got == ["01012100", "0101", "", None, "0101", "ab_1é"]


def test_clean_code_dots(spark):
    assert _apply(spark, fc.clean_code_dots, ["0101.21.10", "0101", None]) == [
        "01012110", "0101", None]


def test_pad_code_never_truncates(spark):
    got = _apply(spark, fc.pad_code, ["0101", "0101210000", "", None, "01012110"])
    assert got == ["01010000", "0101210000", "00000000", None, "01012110"]


def test_prefixes_are_nested(spark):
    codes = ["01012110", "0101", "01", "", None]
    heads = _apply(spark, lambda c: fc.code_prefix(c, 4), codes)
    sub5 = _apply(spark, lambda c: fc.code_prefix(c, 3), codes)
    sub6 = _apply(spark, lambda c: fc.code_prefix(c, 2), codes)
    assert heads == ["0101", "", "", "", None]
    assert sub5 == ["01012", "0", "", "", None]
    assert sub6 == ["010121", "01", "", "", None]
    for h, s5, s6 in zip(heads, sub5, sub6):
        if h is not None:
            assert s5.startswith(h) and s6.startswith(s5)


def test_level_flags_are_exclusive(spark):
    codes = ["01010000", "01011000", "01011100", "01011110", "00000000", None, "0101"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, c string")
    flags = fc.level_flags("c")
    rows = df.select("i", *[v.alias(k) for k, v in flags.items()]).orderBy("i").collect()
    got = [(r["heading"], r["sub5"], r["sub6"]) for r in rows]
    assert got == [(True, False, False), (False, True, False), (False, False, True),
                   (False, False, False), (True, False, False), (False, False, False),
                   (False, False, False)]


def _to_roman(n):
    # Plain conversion used only to produce test inputs.
    parts = [(1000, "M"), (900, "CM"), (500, "D"), (400, "CD"), (100, "C"), (90, "XC"),
             (50, "L"), (40, "XL"), (10, "X"), (9, "IX"), (5, "V"), (4, "IV"), (1, "I")]
    out = []
    for v, s in parts:
        while n >= v:
            out.append(s)
            n -= v
    return "".join(out)


def test_roman_value_inverts_every_numeral(spark):
    rows = [(n, _to_roman(n)) for n in range(1, 4000)]
    df = spark.createDataFrame(rows, "n int, s string")
    assert df.where(~fc.roman_value("s").eqNullSafe(F.col("n"))).count() == 0
    assert df.where(~fc.roman_value(F.lower("s")).eqNullSafe(F.col("n"))).count() == 0


@pytest.mark.parametrize("text, value", [
    ("I", 1), ("IV", 4), ("IX", 9), ("XIV", 14), ("XIX", 19), ("XXI", 21), ("XL", 40),
    ("XC", 90), ("CD", 400), ("CM", 900), ("MCMXCIV", 1994), ("xiv", 14), ("IIII", None),
    ("", None), ("Section", None), (" IV", None), ("MMMM", None), (None, None), ("VX", None),
])
def test_roman_value_cases(spark, text, value):
    assert _apply(spark, fc.roman_value, [text]) == [value]


def test_strict_int(spark):
    got = _apply(spark, fc.strict_int,
                 [" 12 ", "NA", "", "12a", "IV", "0101.21.10", "-3", "+7", "2147483648",
                  "01012100", None, "\t5\n"])
    assert got == [12, None, None, None, None, None, -3, 7, None, 1012100, None, 5]


def test_digits_int(spark):
    got = _apply(spark, fc.digits_int, ["12", " 12", "-1", "", None, "007"])
    assert got == [12, None, None, None, None, 7]
