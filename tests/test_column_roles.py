"""Schedule lines read from columns in any order."""

from itertools import permutations

import pytest

from schedkit.operators.column_roles import ROLES, name_by_content

FIELDS = ["reference_number", "statistical_code", "unit", "goods", "rate", "tariff_concession_orders"]
HEADER = ["Reference Number", "Statistical Code", "Unit", "Goods", "Rate", "Orders"]
LINES = [["0101", "", "", "LIVE ANIMALS", "", ""], ["0101.2", "", "", "- horses:", "", ""],
         ["0101.21.10", "12", "No", "-- for breeding", "5%", "TCO 1234567"], ["0101.21.20*", "14", "kg", "-- other", "5% or $2/kg", ""],
         [None, None, None, None, None, None], ["0101.29.00", "10", "m2", "--- 500 g or less", "Free", ""]]


def read(spark, tables):
    rows = [(i, [j == 0 and head for j in range(len(grid))], grid) for i, (head, grid) in enumerate(tables)]
    got = {}
    for r in name_by_content(spark.createDataFrame(rows, "fetch_id int, is_header array<boolean>, grid array<array<string>>")).collect():
        got.setdefault(r.fetch_id, []).append((r.row_ord, [r[f] for f in FIELDS]))
    return {i: [line for _, line in sorted(lines)] for i, lines in got.items()}


@pytest.mark.parametrize("width", [5, 6])
def test_every_order_of_columns_gives_the_same_lines(spark, width):
    orders = list(permutations(range(width)))[::7]
    # The header names other columns than those below it.
    tables = [(i % 2 == 0, ([HEADER[:width]] if i % 2 == 0 else []) + [[line[c] for c in order] for line in LINES]) for i, order in enumerate(orders)]
    want = [line[:width] + [None] * (6 - width) for line in LINES]
    assert read(spark, tables) == {i: want for i in range(len(orders))}


def test_other_tables(spark):
    tables = [(False, [["a", "b"]]), (True, [HEADER]), (False, [LINES[2] + ["a note on the line that is longer than goods", ""]] * 2), (False, [])]
    got = read(spark, tables)
    assert set(got) == {2} and [got[2][0][FIELDS.index(r)] for r in ROLES[:2]] == ["0101.21.10", "5%"]
