"""Extra-code lines: lines of CSV files with the columns of the finished schedule.

Every field arrives as text.  Loading trims the fields, turns the literal
``NA`` and empty strings into NULL, checks the number columns and types them;
bad lines are quarantined with the column that failed, not dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedkit.functions.codes import clean_code_dots, digits_int, strict_int
from schedkit.functions.text import trim_ws
from schedkit.sources.tables import SCHEDULE_COLUMNS

KEY = ["source_file", "line_no"]


def number_columns(columns: list[str], part: str = "number") -> list[str]:
    """Columns whose name contains ``part``, case ignored."""
    return [c for c in columns if part.lower() in c.lower()]


def as_text(extra: DataFrame) -> DataFrame:
    """Every schedule column as text (the CSV is read with no type inference)."""
    return extra.select("source_file", F.col("line_no").cast("int"),
                        *[F.col(c).cast("string").alias(c) for c in SCHEDULE_COLUMNS])


def cast_number_columns(extra: DataFrame) -> DataFrame:
    """Cast every column whose name contains 'number' to int; bad text becomes NULL."""
    cols = number_columns(SCHEDULE_COLUMNS)
    return extra.withColumns({c: strict_int(c) for c in cols})


def drop_null_numbers(typed: DataFrame) -> DataFrame:
    """Keep rows whose number columns are all non-NULL."""
    return typed.dropna(subset=number_columns(SCHEDULE_COLUMNS))


def _blank_to_null(c: str):
    t = trim_ws(c)
    return F.when((t == "NA") | (t == ""), None).otherwise(t)


def load(extra: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and type the lines.

    Returns (good lines: source_file, line_no, the 16 schedule columns with
    the six ``_number`` columns as int; quarantine: source_file, line_no,
    column, value of each failing field).  Copies of a line count once.
    """
    lines = as_text(extra).dropDuplicates(KEY)
    cleaned = lines.select(*KEY, *[_blank_to_null(c).alias(c) for c in SCHEDULE_COLUMNS])
    nums = number_columns(SCHEDULE_COLUMNS, "_number")
    failures = [F.when(F.col(c).isNotNull() & ~F.col(c).rlike(r"\A[0-9]+\z")
                       | (F.col(c).rlike(r"\A[0-9]+\z") & digits_int(c).isNull()),
                       F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                for c in nums]
    failures.append(F.when(F.col("reference_number").isNull(),
                           F.struct(F.lit("reference_number").alias("column"),
                                    F.lit(None).cast("string").alias("value"))))
    checked = cleaned.withColumn("__fail", F.filter(F.array(*failures), lambda x: x.isNotNull()))
    good = (checked.where(F.size("__fail") == 0).drop("__fail")
            .withColumns({c: digits_int(c) for c in nums}))
    bad = (checked.where(F.size("__fail") > 0)
           .select(*KEY, F.explode("__fail").alias("f"))
           .select(*KEY, F.col("f.column").alias("column"), F.col("f.value").alias("value")))
    return good.select(*KEY, *SCHEDULE_COLUMNS), bad


def conflicts(extra: DataFrame) -> DataFrame:
    """Keys (file, cleaned reference number, statistical code) found on two or more
    distinct lines, with the number of distinct line contents."""
    lines = as_text(extra).dropDuplicates(KEY)
    keyed = lines.select(
        "source_file", "line_no",
        clean_code_dots(trim_ws("reference_number")).alias("reference_number_key"),
        trim_ws("statistical_code").alias("statistical_code_key"),
        F.struct(*SCHEDULE_COLUMNS).alias("content"))
    keyed = keyed.where(F.col("reference_number_key").isNotNull())
    out = (keyed.groupBy("source_file", "reference_number_key", "statistical_code_key")
           .agg(F.count_distinct("line_no").cast("bigint").alias("n_lines"),
                F.count_distinct("content").cast("bigint").alias("n_variants")))
    return out.where(F.col("n_lines") >= 2).select(
        "source_file", F.col("reference_number_key").alias("reference_number"),
        F.col("statistical_code_key").alias("statistical_code"), "n_lines", "n_variants")


def for_editions(good: DataFrame, editions: DataFrame) -> DataFrame:
    """Typed extra-code lines tagged with the editions that name their file."""
    eds = editions.where(F.col("extra_codes_file").isNotNull()).select(
        "edition_id", F.col("extra_codes_file").alias("source_file"))
    return good.join(eds, "source_file", "inner")


# The same steps in plain SQL over the table ``extra_codes``.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
_NUMBERS = number_columns(SCHEDULE_COLUMNS, "_number")


def _strict_int_sql(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _blank_sql(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN {t} IN ('NA', '') THEN NULL ELSE {t} END"


TRIMMED_CHAPTER_SQL = f"""
SELECT source_file, line_no, trim(chapter_number, {_WS}) AS chapter_number_trim
FROM extra_codes
"""

NUMBER_COLUMNS_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{_strict_int_sql(c)} AS {c}" for c in number_columns(SCHEDULE_COLUMNS))
    + " FROM extra_codes")

NON_NULL_NUMBERS_SQL = (
    f"SELECT * FROM ({NUMBER_COLUMNS_SQL}) t WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in number_columns(SCHEDULE_COLUMNS)))

GOOD_LINES_SQL = (
    "WITH c AS (SELECT DISTINCT source_file, line_no, "
    + ", ".join(f"{_blank_sql(c)} AS {c}" for c in SCHEDULE_COLUMNS)
    + " FROM extra_codes) SELECT source_file, line_no, "
    + ", ".join(f"CAST({c} AS INTEGER) AS {c}" if c in _NUMBERS else c for c in SCHEDULE_COLUMNS)
    + " FROM c WHERE reference_number IS NOT NULL AND "
    + " AND ".join(f"({c} IS NULL OR (regexp_full_match({c}, '[0-9]+') "
                   f"AND TRY_CAST({c} AS INTEGER) IS NOT NULL))" for c in _NUMBERS))

CONFLICTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM extra_codes), "
    f"k AS (SELECT source_file, line_no, replace(trim(reference_number, {_WS}), '.', '') AS rn, "
    f"trim(statistical_code, {_WS}) AS sc, row({', '.join(SCHEDULE_COLUMNS)}) AS content "
    "FROM d WHERE reference_number IS NOT NULL) "
    "SELECT source_file, rn AS reference_number, sc AS statistical_code, "
    "count(DISTINCT line_no) AS n_lines, count(DISTINCT content) AS n_variants "
    "FROM k GROUP BY source_file, rn, sc HAVING count(DISTINCT line_no) >= 2")
