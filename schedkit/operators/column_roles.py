"""Tells the columns of schedule tables apart by what stands in them, wherever a page puts them.

Every cell votes for what it looks like: a dotted code, a short number, a rate, a concession order, a unit or
a description.  The roles then choose their columns one after the other, those that are hardest to mistake first.
All of it is done within a table's row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedkit.operators import tables as tb

# In the order in which they choose, each with what a cell must look like to vote for it.
_LOOKS = {
    "reference_number": r"[0-9]{4}(\.[0-9]{1,2}){0,2}\s*\*?",
    "rate": r"(?i)free|.*[0-9]\s*%.*|\$\s*[0-9].*",
    "goods": r"(?s).*\p{L}.*",
    "statistical_code": r"[0-9]{1,3}",
    "unit": r"\p{L}[\p{L}0-9 ./]{0,9}",
    "tariff_concession_orders": r".*[0-9]{5,}.*",
}
ROLES = list(_LOOKS)
LEAST_WIDTH = 5
_LONG = 12


def _votes(cell: Column) -> list[Column]:
    """How much a cell speaks for each role.  Other roles' texts say nothing for goods, long ones and those with a dash the most."""
    text = F.coalesce(cell, F.lit(""))
    looks = {role: text.rlike(rf"\A\s*(?:{pattern})\s*\z") for role, pattern in _LOOKS.items()}
    described = looks["goods"] & ~looks["rate"] & ~looks["tariff_concession_orders"]
    goods = F.when(described & ((F.length(text) > _LONG) | text.startswith("-")), 5).when(described, 1).otherwise(0)
    return [goods if role == "goods" else looks[role].cast("int") for role in ROLES]


def column_roles(data: Column) -> Column:
    """The position (from 1) of each role's column in the rows ``data``, in the order of ``ROLES``.

    Each column has one role at most.  Among columns with equal votes, blank ones included, the first is taken; NULL if
    no column is left.  The votes are bound to the state, so they are counted once.
    """
    width = F.size(data[0])
    none = F.array(*[F.lit(0)] * len(ROLES))
    of_column = F.transform(F.sequence(F.lit(1), width), lambda p: F.aggregate(
        data, none, lambda sums, row: F.zip_with(sums, F.array(*_votes(F.get(row, p - 1))), lambda a, b: a + b)))
    start = F.struct(of_column.alias("votes"), F.array().cast("array<int>").alias("chosen"))

    def choose(state: Column, role: Column) -> Column:
        free = F.filter(F.sequence(F.lit(1), F.size(state["votes"])), lambda p: ~F.array_contains(state["chosen"], p))
        best = F.array_max(F.transform(free, lambda p: F.struct(F.get(F.get(state["votes"], p - 1), role).alias("n"), (-p).alias("at"))))
        return F.struct(state["votes"].alias("votes"), F.concat(state["chosen"], F.array(-best["at"])).alias("chosen"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(ROLES) - 1)), start, choose, lambda state: state["chosen"])


def name_by_content(grids: DataFrame) -> DataFrame:
    """Data rows of ``grids`` with their cells named by role, whatever the order of the columns.

    The header row is not read.  Tables narrower than five columns are no schedule tables and are left out; columns
    without a role are dropped, and a role that a table has no column for is NULL.
    """
    wide = grids.where(tb.table_width(F.col("grid")) >= LEAST_WIDTH)
    data = F.when(tb.first_row_is_header(None), F.slice("grid", 2, F.size("grid"))).otherwise(F.col("grid"))
    placed = wide.withColumn("roles", F.when(F.size(data) > 0, column_roles(data)))
    rows = tb.data_rows(placed)
    return rows.select(*[c for c in rows.columns if c not in ("cells", "roles")], *[
        F.try_element_at("cells", F.get("roles", F.lit(i))).alias(role) for i, role in enumerate(ROLES)])
