"""From raw schedule lines to the finished schedule table.

Codes are cleaned and padded to eight digits; the heading, 5-digit and
6-digit names are carried forward in document order (chapter order, then
table and row); the eight-digit lines are kept and typed.  The carry runs per
edition and is bucketed by chapter, so an edition with a huge share of all
lines still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedkit.functions.codes import (
    clean_code, code_prefix, digits_int, level_flags, pad_code, roman_value, strict_int,
)
from schedkit.functions.text import clean_goods, collapse_ws
from schedkit.operators.carry import carry_forward
from schedkit.plans.editions import EditionBuild, LayoutSpec

LINE_KEYS = ["edition_id", "chapter_href", "table_ord", "row_ord"]
DOC_ORDER = ["chapter_ord", "table_ord", "row_ord"]
LEVEL_NAMES = {"heading": "heading_name", "sub5": "sub5_name", "sub6": "sub6_name"}
LEVEL_WIDTH = {"heading": 4, "sub5": 5, "sub6": 6}


def with_codes(lines: DataFrame, blank_code: str = "pad",
               clean: Callable[[str], Column] = clean_code) -> DataFrame:
    """Add code_clean, code8 and goods_clean; ``clean`` is the layout's rule for codes.

    A blank code (nothing left after cleaning) is padded to ``00000000`` by
    default, which reads as a heading, so a blank-code note line becomes the
    running heading name.  ``blank_code="null"`` treats it as no code instead.
    """
    code = clean("reference_number")
    if blank_code == "null":
        code = F.when(code != "", code)
    elif blank_code != "pad":
        raise ValueError(f"blank_code must be 'pad' or 'null', not {blank_code!r}")
    return (lines.withColumn("code_clean", code)
            .withColumn("code8", pad_code("code_clean"))
            .withColumn("goods_clean", clean_goods("goods")))


def with_prefixes(df: DataFrame) -> DataFrame:
    """heading_code, sub5_code, sub6_code: the padded code without its last 4, 3, 2 characters."""
    return df.withColumns({"heading_code": code_prefix("code8", 4),
                           "sub5_code": code_prefix("code8", 3),
                           "sub6_code": code_prefix("code8", 2)})


def _level_values(flags: dict[str, Column]) -> dict[str, Column]:
    # The carried observation is a struct so that a qualifying line whose
    # goods text is NULL still replaces an earlier name (with NULL).
    return {LEVEL_NAMES[k]: F.when(f, F.struct(F.col("goods_clean").alias("v")))
            for k, f in flags.items()}


def hierarchy_names(lines: DataFrame, order: DataFrame, blank_code: str = "pad",
                    clean: Callable[[str], Column] = clean_code) -> DataFrame:
    """Carry the level names forward over every line of each edition in document order.

    ``lines``: raw lines with LINE_KEYS, reference_number, goods.
    ``order``: edition_id, chapter_href, chapter_ord.
    Adds chapter_ord, code_clean, code8, goods_clean and the three names.
    """
    df = with_codes(lines.join(order.select("edition_id", "chapter_href", "chapter_ord"),
                               ["edition_id", "chapter_href"], "inner"), blank_code, clean)
    values = _level_values(level_flags("code8"))
    out = carry_forward(df, values, order=DOC_ORDER, partition=["edition_id"],
                        bucket="chapter_ord")
    return out.withColumns({n: F.col(f"{n}.v") for n in values})


def hierarchy_names_reset(lines: DataFrame, order: DataFrame, blank_code: str = "pad",
                          clean: Callable[[str], Column] = clean_code) -> DataFrame:
    """As ``hierarchy_names`` but each name is carried only among lines sharing its
    parent prefix (first 4, 5 or 6 characters of code8), within the edition."""
    df = with_codes(lines.join(order.select("edition_id", "chapter_href", "chapter_ord"),
                               ["edition_id", "chapter_href"], "inner"), blank_code, clean)
    flags = level_flags("code8")
    for level, name in LEVEL_NAMES.items():
        group = f"__grp_{level}"
        df = df.withColumn(group, F.substring("code8", 1, LEVEL_WIDTH[level]))
        values = {name: F.when(flags[level], F.struct(F.col("goods_clean").alias("v")))}
        df = carry_forward(df, values, order=DOC_ORDER, partition=["edition_id", group],
                           bucket="chapter_ord")
        df = (df.withColumn(name, F.when(F.col(group).isNotNull(), F.col(f"{name}.v")))
              .drop(group))
    return df


def commodity_name() -> Column:
    """Non-NULL level names joined by '; ' in level order; NULL when all are NULL."""
    names = [F.col(n) for n in LEVEL_NAMES.values()]
    all_null = names[0].isNull() & names[1].isNull() & names[2].isNull()
    return F.when(~all_null, F.concat_ws("; ", *names))


def leaf_lines(hier: DataFrame) -> DataFrame:
    """The eight-digit lines, kept after the names were carried over all lines."""
    return hier.where(F.length("code_clean") == 8)


def finished_schedule(spec: LayoutSpec, build: EditionBuild, hier: DataFrame,
                      keep_goods: bool = False) -> DataFrame:
    """The finished 16-column schedule of every edition of a layout.

    Roman sites give integer numbers; aspx sites keep codes and numbers as
    text.  Column 16 is tariff_concession_orders (roman) or notes (aspx,
    the sixth table column).  The commodity path holds the parent levels'
    names only; ``keep_goods=True`` adds the line's own cleaned goods text
    as a last column ``goods``.
    """
    leaves = with_prefixes(leaf_lines(hier)).withColumn("commodity_name", commodity_name())
    chapters = build.chapters.select("edition_id", "chapter_href", "section_href",
                                     "chapter_number", "chapter_name")
    sections = build.sections.select("edition_id", "section_href", "section_number",
                                     "section_name")
    joined = (leaves.join(chapters, ["edition_id", "chapter_href"], "left")
              .join(sections, ["edition_id", "section_href"], "left"))
    as_num = digits_int if spec.numbers_as_int else (lambda c: F.col(c) if isinstance(c, str) else c)
    last_col = ("tariff_concession_orders" if "tariff_concession_orders" in spec.positional_names
                else "x_1")
    last_name = "tariff_concession_orders" if spec.numbers_as_int else "notes"
    return joined.select(
        "edition_id", *DOC_ORDER,
        F.col("section_number"), "section_name", F.col("chapter_number"), "chapter_name",
        as_num(F.col("heading_code")).alias("heading_number"),
        F.col("heading_name"),
        as_num(F.col("sub5_code")).alias("subheading_number_5digit"),
        F.col("sub5_name").alias("subheading_name_5digit"),
        as_num(F.col("sub6_code")).alias("subheading_number_6digit"),
        F.col("sub6_name").alias("subheading_name_6digit"),
        as_num(F.col("code8")).alias("reference_number"),
        "statistical_code", "unit", "commodity_name",
        collapse_ws("rate").alias("rate"), F.col(last_col).alias(last_name),
        *([F.col("goods_clean").alias("goods")] if keep_goods else []))


def unified_schedule(spec: LayoutSpec, schedule: DataFrame) -> DataFrame:
    """Schedule rows of either layout in one typed shape (the roman types).

    aspx numbers are read as integers: Roman section numbers by value, the
    other numbers when they are digits only.
    """
    if spec.numbers_as_int:
        return schedule
    return schedule.select(
        "edition_id", *DOC_ORDER,
        F.coalesce(roman_value("section_number"), strict_int("section_number"))
        .alias("section_number"),
        "section_name", strict_int("chapter_number").alias("chapter_number"), "chapter_name",
        digits_int("heading_number").alias("heading_number"), "heading_name",
        digits_int("subheading_number_5digit").alias("subheading_number_5digit"),
        "subheading_name_5digit",
        digits_int("subheading_number_6digit").alias("subheading_number_6digit"),
        "subheading_name_6digit",
        digits_int("reference_number").alias("reference_number"),
        "statistical_code", "unit", "commodity_name", "rate",
        F.col("notes").alias("tariff_concession_orders"))
