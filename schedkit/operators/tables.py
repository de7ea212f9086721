"""HTML tables as DataFrames: cells, span expansion, shape check, header, naming, types.

``parse_tables`` emits one row per outermost table holding its rows of cells
(``rows: array<array<struct<tag, text, colspan, rowspan>>>``).  A table never
spans two rows of that DataFrame, so everything after it - span layout,
padding, the shape check, header detection, type inference - is computed
per table, without a shuffle.  Spans are
laid out in an Arrow-batched Python step, one table at a time; tables known
to have no row spans can take the pure expression path instead.
"""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedkit.operators import grid_expand
from schedkit.operators.html_parse import tables_from_batches

CELL_STRUCT = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("colspan", T.IntegerType()), T.StructField("rowspan", T.IntegerType()),
])
TABLE_STRUCT = T.StructType([
    T.StructField("table_ord", T.IntegerType()),
    T.StructField("rows", T.ArrayType(T.ArrayType(CELL_STRUCT))),
])

# Positional names of schedule table columns: the six columns of the
# 2019-style site followed by ten spare columns.
ROMAN_POSITIONAL = (["reference_number", "statistical_code", "unit", "goods", "rate",
                     "tariff_concession_orders"] + [f"x_{i}" for i in range(1, 11)])
# The seven positional names of the 2017-style site.
ASPX_POSITIONAL = ["reference_number", "statistical_code", "unit", "goods", "rate",
                   "x_1", "x_2"]

INT_RE = r"\A[+-]?[0-9]+\z"
DOUBLE_RE = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_tables(pages: DataFrame, keep: list[str] | tuple = ("fetch_id",),
                 trim: bool = True) -> DataFrame:
    """One row per outermost ``<table>`` of each page: keep columns, table_ord (1-based), rows.

    ``keep`` columns of the page row are carried onto its tables in the task.
    Cell texts are trimmed of spaces, tabs and line breaks unless ``trim`` is off.
    """
    keep = list(keep)
    schema = T.StructType([pages.schema[k] for k in keep] + TABLE_STRUCT.fields)
    body = partial(tables_from_batches, keep=keep, trim=trim)
    return pages.select(*keep, "html").mapInArrow(body, schema)


def header_flags() -> Column:
    """Per row: every cell is ``<th>`` (a row without cells counts as all ``<th>``)."""
    return F.transform("rows", lambda r: F.forall(r, lambda c: c["tag"] == "th"))


def has_rowspan() -> Column:
    return F.exists(F.flatten("rows"), lambda c: c["rowspan"] > 1)


def _others(df: DataFrame, *drop: str) -> list[str]:
    return [c for c in df.columns if c not in drop]


def table_cells(tables: DataFrame) -> DataFrame:
    """One row per cell (1-based ordinals); a row without cells gives one all-NULL cell row.

    Columns other than ``rows`` are carried along.
    """
    keep = _others(tables, "rows")
    rows = tables.select(*keep, F.posexplode("rows").alias("row_pos", "cells"))
    cells = rows.select(*keep, (F.col("row_pos") + 1).alias("row_ord"),
                        F.posexplode_outer("cells").alias("cell_pos", "cell"))
    return cells.select(
        *keep, F.col("row_ord").cast("int"),
        (F.col("cell_pos") + 1).cast("int").alias("cell_ord"),
        F.col("cell.tag").alias("tag"), F.col("cell.text").alias("text"),
        F.col("cell.colspan").alias("colspan"), F.col("cell.rowspan").alias("rowspan"))


def _pad_rows(grid: Column) -> Column:
    width = F.coalesce(F.array_max(F.transform(grid, lambda r: F.size(r))), F.lit(0))
    return F.transform(grid, lambda r: F.concat(
        r, F.array_repeat(F.lit(None).cast("string"), width - F.size(r))))


def colspan_grid(tables: DataFrame) -> DataFrame:
    """Expand column spans with array expressions: each text repeated colspan times,
    rows padded with NULL to the widest row.  Exact for tables without row spans.

    Output: the other columns, is_header (per row), grid.
    """
    expanded = F.transform("rows", lambda r: F.flatten(F.transform(
        r, lambda c: F.array_repeat(c["text"], c["colspan"]))))
    return tables.select(*_others(tables, "rows"), header_flags().alias("is_header"),
                         _pad_rows(expanded).alias("grid"))


def span_grid(tables: DataFrame) -> DataFrame:
    """Lay out row and column spans in Arrow-batched tasks, one table at a time."""
    staged = tables.select(*_others(tables, "rows"), header_flags().alias("is_header"), "rows")
    schema = T.StructType([f for f in staged.schema.fields if f.name != "rows"]
                          + [T.StructField("grid", T.ArrayType(T.ArrayType(T.StringType())))])
    return staged.mapInArrow(grid_expand.occupancy_batches, schema)


def table_grid(tables: DataFrame) -> DataFrame:
    """Grid of every table by the HTML table model, in one Arrow-batched layout pass.

    One pass over all tables keeps the parsed input to a single consumer, so
    pages are never parsed twice for two branches; for a table without row
    spans the layout is a single linear walk.  ``colspan_grid`` gives the same
    grid with built-in expressions where tables are known to have no row spans.
    """
    return span_grid(tables)


def _explode_rows(df: DataFrame, keep: list[str], array: Column) -> DataFrame:
    """``keep`` columns with (pos, item) per element of ``array``; empty arrays give
    no row.

    The outer form plus a filter after it is used on purpose: for a plain
    explode the optimizer infers a ``size(array) > 0`` filter and pushes it
    below the projection, which copies the whole array expression - for
    grids built from spans, several higher-order functions - into the filter
    and evaluates it again per row.
    """
    return (df.select(*keep, F.posexplode_outer(array).alias("pos", "item"))
            .where(F.col("pos").isNotNull()))


def grid_rows(grids: DataFrame) -> DataFrame:
    """One row per table row: other columns, row_ord (1-based), is_header, cells."""
    keep = _others(grids, "is_header", "grid")
    exploded = _explode_rows(grids, keep, F.arrays_zip(
        F.col("is_header").alias("h"), F.col("grid").alias("g"))).withColumnRenamed("item", "z")
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("row_ord"),
                           F.col("z.h").alias("is_header"), F.col("z.g").alias("cells"))


def first_row_is_header(header: bool | None = None) -> Column:
    """Whether a table's first grid row is its header.

    ``header=None`` decides per table: the first row is the header when all its
    cells are ``<th>``.  ``True`` or ``False`` forces the choice for every table.
    """
    if header is None:
        return F.coalesce(F.try_element_at("is_header", F.lit(1)), F.lit(False))
    return F.lit(bool(header))


def data_grid(grids: DataFrame, header: bool | None = None) -> DataFrame:
    """Grids without their header row (see ``first_row_is_header``)."""
    first_is_header = first_row_is_header(header)
    return grids.select(
        *_others(grids, "is_header", "grid"),
        F.when(first_is_header, F.slice("grid", 2, F.size("grid"))).otherwise(F.col("grid"))
        .alias("grid"),
        F.when(first_is_header, F.lit(2)).otherwise(F.lit(1)).alias("first_row_ord"))


def data_rows(grids: DataFrame, header: bool | None = None) -> DataFrame:
    """Data rows (header dropped) keeping their row_ord in the table."""
    d = data_grid(grids, header)
    keep = _others(d, "grid", "first_row_ord")
    exploded = _explode_rows(d, [*keep, "first_row_ord"], F.col("grid")).withColumnRenamed(
        "item", "cells")
    return exploded.select(*keep,
                           (F.col("pos") + F.col("first_row_ord")).cast("int").alias("row_ord"),
                           "cells")


def table_width(grid: Column) -> Column:
    return F.coalesce(F.try_element_at(F.transform(grid, lambda r: F.size(r)), F.lit(1)),
                      F.lit(0))


def _shape_columns() -> dict[str, Column]:
    widths = F.transform("rows", lambda r: F.aggregate(
        r, F.lit(0).cast("bigint"), lambda a, c: a + c["colspan"].cast("bigint")))
    cells = F.flatten("rows")
    n_rows = F.size("rows").cast("int")
    max_width = F.coalesce(F.array_max(widths), F.lit(0)).cast("int")
    n_widths = F.size(F.array_distinct(widths)).cast("int")
    rowspan_total = F.aggregate(cells, F.lit(0).cast("bigint"),
                                lambda a, c: a + c["rowspan"].cast("bigint"))
    colspan_total = F.aggregate(cells, F.lit(0).cast("bigint"),
                                lambda a, c: a + c["colspan"].cast("bigint"))
    full = F.coalesce(F.array_max(widths), F.lit(0)).cast("bigint") * n_rows
    return {"n_rows": n_rows, "n_widths": n_widths, "max_width": max_width,
            "rowspan_total": rowspan_total, "colspan_total": colspan_total,
            "needs_fill": (n_widths > 1) & (rowspan_total != full) & (colspan_total != full)}


def table_check(tables: DataFrame) -> DataFrame:
    """Shape statistics of each table and whether it needs filling.

    Row width is the sum of colspans of the row (0 for an empty row).  A table
    needs filling when its rows have more than one width and neither the total
    of rowspans nor the total of colspans equals ``max_width * n_rows``.
    """
    return tables.select(*_others(tables, "rows"),
                         *[c.alias(n) for n, c in _shape_columns().items()])


def split_by_check(tables: DataFrame, fill: bool = True) -> tuple[DataFrame, DataFrame]:
    """Tables to keep, and tables quarantined because they need filling while
    ``fill`` is off (their shape statistics, without the cells)."""
    flagged = tables.withColumn("needs_fill", _shape_columns()["needs_fill"])
    if fill:
        return tables, table_check(tables).where(F.lit(False))
    return (flagged.where(~F.col("needs_fill")).drop("needs_fill"),
            table_check(flagged.where(F.col("needs_fill")).drop("needs_fill")))


def header_names(header: bool | None = None) -> Column:
    """Column names of a table row of ``grids``: the first grid row when it is the
    header, else ``X1..Xn`` for the grid width."""
    width = table_width(F.col("grid"))
    generated = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
                            lambda i: F.concat(F.lit("X"), i.cast("string")))
    generated = F.when(width > 0, generated).otherwise(F.array().cast("array<string>"))
    return F.when(first_row_is_header(header),
                  F.try_element_at("grid", F.lit(1))).otherwise(generated)


def table_header(grids: DataFrame, header: bool | None = None) -> DataFrame:
    """Column names of each table: its first grid row when that row is the header
    (see ``first_row_is_header``), else ``X1..Xn`` for the grid width; with a flag
    for duplicate names."""
    return (grids.select(*_others(grids, "is_header", "grid"),
                         header_names(header).alias("names"),
                         first_row_is_header(header).alias("has_header"))
            .withColumn("duplicate_names",
                        F.size(F.array_distinct("names")) < F.size("names")))


def name_by_position(grids: DataFrame, names: list[str], max_width: int | None = None,
                     header: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Data rows with their cells named by position (past a row's end is NULL).

    With ``max_width`` set, tables wider than it are left out and returned as
    a report (fetch_id, table_ord, width); otherwise further columns are
    simply not selected.
    """
    sized = grids.withColumn("width", table_width(F.col("grid")))
    if max_width is None:
        kept, wide = sized, sized.where(F.lit(False))
    else:
        kept = sized.where(F.col("width") <= max_width)
        wide = sized.where(F.col("width") > max_width)
    rows = data_rows(kept.drop("width"), header)
    named = rows.select(*_others(rows, "cells"),
                        *[F.try_element_at("cells", F.lit(i + 1)).alias(n)
                          for i, n in enumerate(names)])
    return named, wide.select(*_others(wide, "is_header", "grid"))


def infer_types(grids: DataFrame, dec: str = ".", header: bool | None = None) -> DataFrame:
    """Per data column of each table: 'int', 'double' or 'string'.

    'int' when every non-NULL, non-empty value is an optional sign and digits
    within 32-bit range; 'double' when each is a decimal number with ``dec`` as
    the decimal mark; otherwise, and for columns with no value at all, 'string'.
    Computed per table with array expressions, so no shuffle is needed.
    """
    double_re = DOUBLE_RE.replace(r"\.", re.escape(dec))
    d = data_grid(grids, header)
    width = F.coalesce(F.array_max(F.transform("grid", lambda r: F.size(r))), F.lit(0))

    def column_type(i: Column) -> Column:
        values = F.filter(F.transform("grid", lambda r: F.try_element_at(r, i)),
                          lambda v: v.isNotNull() & (v != ""))
        is_int = F.forall(values, lambda v: v.rlike(INT_RE) & v.try_cast("int").isNotNull())
        is_double = F.forall(values, lambda v: v.rlike(double_re))
        kind = (F.when(F.size(values) == 0, "string").when(is_int, "int")
                .when(is_double, "double").otherwise("string"))
        return F.struct(i.alias("col_ord"), kind.alias("inferred"))

    cols = F.when(width > 0, F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
                                         column_type))
    keep = _others(d, "grid", "first_row_ord")
    out = _explode_rows(d, keep, cols)
    return out.select(*keep, F.col("item.col_ord").cast("int").alias("col_ord"),
                      F.col("item.inferred").alias("inferred"))


def typed_cells(grids: DataFrame, dec: str = ".", missing: str = "NA", header: bool | None = None
                ) -> DataFrame:
    """One row per data cell: the other columns, row_ord, col_ord (from 1), name, type, int_value,
    double_value, string_value.

    A column of a table is 'int' when each of its values is an optional sign and digits within 32 bits,
    'double' when each is digits with at most one ``dec``, else 'string'.  Empty and ``missing`` cells don't
    count; the latter, like NULL ones, have no value, and empty cells only have one in text columns.
    """
    number = rf"\A[+-]?(?=.*[0-9])[0-9]*({re.escape(dec)})?[0-9]*\z"
    named = grids.withColumn("names", header_names(header))
    tables = data_grid(named, header)

    def column_type(i: Column) -> Column:
        values = F.filter(F.transform("grid", lambda r: F.try_element_at(r, i)),
                          lambda v: v.isNotNull() & ~v.isin("", missing))
        return (F.when(F.size(values) == 0, "string")
                .when(F.forall(values, lambda v: v.rlike(INT_RE) & v.try_cast("int").isNotNull()), "int")
                .when(F.forall(values, lambda v: v.rlike(number)), "double").otherwise("string"))

    width = F.coalesce(F.array_max(F.transform("grid", lambda r: F.size(r))), F.lit(0))
    types = F.when(width > 0, F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), column_type))
    keep = _others(tables, "grid", "first_row_ord", "names")
    rows = _explode_rows(tables.withColumn("types", types), [*keep, "first_row_ord", "names", "types"], F.col("grid"))
    cells = rows.select(*keep, (F.col("pos") + F.col("first_row_ord")).cast("int").alias("row_ord"), "names",
                        "types", F.posexplode("item").alias("at", "cell"))
    text = F.when(F.col("cell") != missing, F.col("cell"))
    kind = F.get("types", F.col("at"))
    return cells.select(
        *keep, "row_ord", (F.col("at") + 1).cast("int").alias("col_ord"), F.get("names", F.col("at")).alias("name"),
        kind.alias("type"), F.when(kind == "int", text.try_cast("int")).alias("int_value"),
        F.when(kind == "double", F.replace(text, F.lit(dec), F.lit(".")).try_cast("double")).alias("double_value"),
        F.when(kind == "string", text).alias("string_value"))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union tables of different widths by column name; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def html_tables(pages: DataFrame, keep: list[str] | tuple = ("fetch_id",),
                header: bool | None = None, trim: bool = True, fill: bool = True
                ) -> tuple[DataFrame, DataFrame]:
    """Every outermost table of every page as named rows, in one call.

    Returns the data rows - keep columns, table_ord, row_ord, names (the
    table's column names, see ``table_header``), cells (spans laid out by the
    HTML table model, padded with NULL) - and the shape report of tables set
    aside because they need filling while ``fill`` is off.
    """
    tables, quarantined = split_by_check(parse_tables(pages, keep, trim), fill)
    grids = table_grid(tables).withColumn("names", header_names(header))
    rows = data_rows(grids, header)
    return rows.select(*keep, "table_ord", "row_ord", "names", "cells"), quarantined
