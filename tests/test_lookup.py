"""Codes as people type them."""

import pytest
from pyspark.sql import functions as F

from schedkit.plans.lookup import nearest_lines, typed_readings

LINES = [(1, "0101", "Animals"), (1, "01012", "Live"), (1, "01012110", "Horses"), (1, "0901", "Coffee"), (1, "090121", "Roasted"),
         (1, "10121", "Other"), (2, "0101", "Animals"), (2, "010121", "Horses")]


@pytest.mark.parametrize("code,readings", [
    ("0101.21.10", ["01012110"]), (" 0101 2110* ", ["01012110"]), ("1012110", ["01012110"]), ("see 0101.21, or later", ["010121"]),
    ("101", ["0101"]), ("10121", ["10121", "010121"]), ("0101.21.10.99", ["01012110"]), ("", []), ("no code", []), ("12", []), (None, [])])
def test_readings(spark, code, readings):
    assert spark.createDataFrame([(code,)], "code string").select(typed_readings(F.col("code"))).first()[0] == readings


def test_line_or_nearest_parent_in_every_edition(spark):
    lines = spark.createDataFrame([(*r, "kg", "5%") for r in LINES], "edition_id long, digits string, goods string, unit string, rate string")
    asked = ["0101.21.10", "101.21.10", "0101.29.00", "0901.21.99", "10121", "9999", None, "0101.21.10"]
    lookups = spark.createDataFrame(list(enumerate(asked)), "lookup_id long, code string")
    got = {(r.lookup_id, r.edition_id): (r.found, r.is_exact) for r in nearest_lines(lookups, lines).collect()}
    assert got == {
        (0, 1): ("01012110", True), (0, 2): ("010121", False), (1, 1): ("01012110", True), (1, 2): ("010121", False),
        (2, 1): ("01012", False), (2, 2): ("0101", False), (3, 1): ("090121", False), (4, 1): ("10121", True), (4, 2): ("010121", True),
        (5, None): (None, None), (6, None): (None, None), (7, 1): ("01012110", True), (7, 2): ("010121", False)}
