"""Readers for the crawl store.  Each table is one Parquet dataset under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# URL of the schedule index page, which lists the published editions.
INDEX_URL = "https://www.tariff.example.gov/schedules"

# Columns of the finished 2019-style schedule, in order; also the columns of
# the extra-code CSV files.
SCHEDULE_COLUMNS = [
    "section_number", "section_name", "chapter_number", "chapter_name",
    "heading_number", "heading_name", "subheading_number_5digit", "subheading_name_5digit",
    "subheading_number_6digit", "subheading_name_6digit", "reference_number",
    "statistical_code", "unit", "commodity_name", "rate", "tariff_concession_orders",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page fetch: fetch_id, url, edition_id, fetched_at, stored_at,
    http_status, content_type, html."""
    return read_table(spark, tables_dir, "crawl_pages")


def read_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edition registry: one row per edition with its layout and base URL."""
    return read_table(spark, tables_dir, "editions")


def read_extra_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the extra-code CSV files, every field as text."""
    return read_table(spark, tables_dir, "extra_codes")
