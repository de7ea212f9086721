"""Looks up codes as people type them: the line itself, or else its nearest parent, in every edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedkit.functions.text import collapse_ws
from schedkit.plans import editions as pe
from schedkit.plans import schedule as ps

# Digits of a heading, 5-digit and 6-digit subheading and of a finished line.
CODE_LENGTHS = (4, 5, 6, 8)


def coded_lines(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Every line with a code, headings included: edition_id, digits, goods, unit, rate; the first line of each code."""
    parts = []
    for spec in (pe.ROMAN, pe.ASPX):
        build = pe.walk_editions(spec, editions, crawl)
        lines = ps.with_codes(build.lines.join(build.chapters.select("edition_id", "chapter_href", "chapter_ord"),
                                               ["edition_id", "chapter_href"]), clean=spec.clean_code)
        parts.append(lines.select("edition_id", F.regexp_replace("code_clean", r"[^0-9]", "").alias("digits"),
                                  F.struct(*ps.DOC_ORDER).alias("place"), F.col("goods_clean").alias("goods"), "unit",
                                  collapse_ws("rate").alias("rate")))
    return (parts[0].unionByName(parts[1]).where(F.length("digits").isin(*CODE_LENGTHS)).groupBy("edition_id", "digits")
            .agg(F.min_by(F.struct("goods", "unit", "rate"), "place").alias("line")).select("edition_id", "digits", "line.*"))


def typed_readings(code: Column) -> Column:
    """The digits that a typed code may stand for, likeliest first.

    The code is the first stretch of digits, dots and blanks, so stars and words around it do not matter.  An odd number of
    digits may lack the leading zero: three and seven always do, five may also be a 5-digit subheading.  More than eight
    digits are cut to eight.  NULL and texts without four digits at least, three without the zero, give none.
    """
    digits = F.substring(F.regexp_replace(F.regexp_extract(code, r"[0-9][0-9.\s]*", 0), r"[^0-9]", ""), 1, 8)
    padded = F.concat(F.lit("0"), digits)
    length = F.length(digits)
    return (F.when(length.isin(3, 7), F.array(padded)).when(length == 5, F.array(digits, padded))
            .when(length >= 4, F.array(digits)).otherwise(F.array().cast("array<string>")))


def nearest_lines(lookups: DataFrame, lines: DataFrame) -> DataFrame:
    """The line of each code of ``lookups`` (lookup_id, code) in every edition, or its nearest parent there.

    ``lines`` are ``coded_lines``.  Columns: lookup_id, code, edition_id, found (the digits of the line), is_exact, goods, unit,
    rate.  The longest leading part of the code that an edition lists wins; of two readings of the same text, the
    likelier one wins among equally long parts.  A code that no edition knows, not even its heading, gives one row with NULL
    edition_id.  Equal texts are looked up once.
    """
    readings = (lookups.select("code").distinct().where(F.col("code").isNotNull())
                .select("code", F.posexplode(typed_readings(F.col("code"))).alias("reading", "digits")))
    parts = F.array(*[F.when(F.length("digits") >= n, F.substring("digits", 1, n)) for n in CODE_LENGTHS])
    asked = (readings.select("code", "reading", F.col("digits").alias("asked"), F.explode(parts).alias("digits"))
             .where(F.col("digits").isNotNull()))
    found = (asked.join(lines, "digits").groupBy("code", "edition_id")
             .agg(F.max_by(F.struct("digits", "asked", "goods", "unit", "rate"),
                           F.struct(F.length("digits"), -F.col("reading"))).alias("best")))
    return (lookups.select("lookup_id", "code").join(found, "code", "left")
            .select("lookup_id", "code", "edition_id", F.col("best.digits").alias("found"),
                    (F.col("best.digits") == F.col("best.asked")).alias("is_exact"), "best.goods", "best.unit", "best.rate"))
