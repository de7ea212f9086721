"""Runnable jobs: each takes a session and the folder holding the crawl store tables
(``crawl_pages``, ``editions``, ``extra_codes`` as Parquet) and returns a DataFrame.

Nothing here collects data; the caller decides whether to write, show or
count the result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.functions import codes as fc
from schedkit.functions import text as ft
from schedkit.operators import links as lk
from schedkit.operators import tables as tb
from schedkit.operators.carry import carry_forward, range_buckets
from schedkit.plans import build as pb
from schedkit.plans import crawl as pc
from schedkit.plans import editions as pe
from schedkit.plans import extra_codes as px
from schedkit.plans import graph as pg
from schedkit.plans import lookup as pl
from schedkit.plans import named as pn
from schedkit.plans import redline as rl
from schedkit.plans import schedule as ps
from schedkit.plans import series as pr
from schedkit.session import materialize, run_dir
from schedkit.sources import (
    current_pages as _current, pages_scan as _scan, read_crawl_pages, read_csv_text,
    read_editions, read_extra_codes, read_table, write_csv_text,
)
from schedkit.streaming import current_pages as sc

log = logging.getLogger(__name__)

LINE_KEYS = ps.LINE_KEYS

# Reference results in plain SQL over the tables registered under their names.
EXTRA_CODES_AS_TEXT_SQL = """
SELECT source_file, CAST(line_no AS VARCHAR) AS line_no,
       CASE WHEN section_number = 'NA' THEN NULL ELSE section_number END AS section_number,
       CASE WHEN reference_number = 'NA' THEN NULL ELSE reference_number END AS reference_number,
       CASE WHEN rate = 'NA' THEN NULL ELSE rate END AS rate
FROM extra_codes
"""

EDITIONS_SQL = """
SELECT edition_id, schedule_year, layout, base_url, published_at, title, extra_codes_file
FROM editions
"""

# Latest signup value at or before each event, ordered by ts (NULL first) then
# event_id; rows tied in both see the largest signup value among them.
SIGNUP_CARRY_SQL = """
WITH obs AS (
  SELECT ts, event_id, max(CASE WHEN event_type = 'signup' THEN value END) AS v
  FROM events GROUP BY ts, event_id),
carried AS (
  SELECT ts, event_id,
         last_value(v IGNORE NULLS) OVER (
           ORDER BY ts ASC NULLS FIRST, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_signup_value
  FROM obs)
SELECT e.event_id, e.ts, c.last_signup_value
FROM events e JOIN carried c ON c.event_id = e.event_id AND c.ts IS NOT DISTINCT FROM e.ts
"""


def _current_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(read_crawl_pages(spark, tables_dir))


def _chapter_pages(current: DataFrame) -> DataFrame:
    return current.where(F.col("url").contains("chapter-"))


def _walk(spark: SparkSession, tables_dir: str, layout: str) -> pe.EditionBuild:
    return pe.walk_editions(pe.LAYOUTS[layout], read_editions(spark, tables_dir),
                            read_crawl_pages(spark, tables_dir))


# ---- pages and links ------------------------------------------------------

def current_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest good fetch of every URL with its good and failed fetch counts."""
    return _current_of(spark, tables_dir)


def pages_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fetch with its body length."""
    return _scan(read_crawl_pages(spark, tables_dir))


def links_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every current page in document order."""
    links = lk.extract_links(_current_of(spark, tables_dir), keep=["fetch_id", "url"])
    return links.select("fetch_id", "url", "link_ord", "href", "text")


def links_in_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of current pages inside a ``dl.dl-horizontal`` list."""
    links = lk.extract_links(_current_of(spark, tables_dir), keep=["fetch_id", "url"])
    return links.where("in_container").select("fetch_id", "url", "link_ord", "href", "text")


def which_link(spark: SparkSession, tables_dir: str, pattern: str = "^Chapter") -> DataFrame:
    """Positions of links whose text matches a pattern."""
    return lk.which_link(links_extract(spark, tables_dir), pattern)


def links_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links pointing at a section or chapter page of either layout."""
    links = links_extract(spark, tables_dir)
    return (links.select("fetch_id", "link_ord", ft.trim_ws("href").alias("href"),
                         lk.link_kind("href").alias("kind"))
            .where(F.col("kind").isNotNull()))


def links_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """aspx chapter links left after rejecting blank, all-digit and junk texts."""
    links = links_extract(spark, tables_dir).where(F.col("href").rlike(lk.CHAPTER_HREF_ASPX))
    return lk.reject_matching(links, "text", lk.BLANK_TEXT, lk.DIGITS_TEXT, lk.JUNK_TEXT)


def links_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct chapter link records (url, href, text) inside containers, with counts."""
    links = lk.extract_links(_current_of(spark, tables_dir), keep=["url"]).where("in_container")
    links = links.select("url", ft.trim_ws("href").alias("href"), ft.trim_ws("text").alias("text"))
    links = links.where(F.col("href").rlike(lk.CHAPTER_HREF_ROMAN))
    return links.groupBy("url", "href", "text").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _typed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = lk.extract_links(_current_of(spark, tables_dir), keep=["fetch_id", "url"])
    kind = lk.link_kind("href")
    typed = (links.select("fetch_id", "url", "link_ord", ft.trim_ws("href").alias("href"),
                          kind.alias("kind"), ft.trim_ws("text").alias("text"))
             .where(F.col("kind").isNotNull()))
    return typed.withColumn("type", lk.link_type("kind", "text"))


def link_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and chapter link texts classified as a number label or a name."""
    return _typed_links(spark, tables_dir).select("fetch_id", "link_ord", "kind", "text", "type")


def spread_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (page url, href) with its number text and name text."""
    rows = _typed_links(spark, tables_dir).select("url", "href", "type", "text").distinct()
    wide = lk.spread_pairs(rows, ["url", "href"], "type", "text", ["number", "name"])
    return wide.where(~F.col("ambiguous")).select(
        "url", "href", F.col("number").alias("number_text"), F.col("name").alias("name_text"))


def spread_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(url, href, type) carrying more than one distinct text."""
    rows = _typed_links(spark, tables_dir).select("url", "href", "type", "text").distinct()
    return lk.spread_conflicts(rows, ["url", "href"], "type", "text").withColumnRenamed(
        "n_values", "n_texts")


def url_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link href resolved against the URL of its page."""
    links = links_extract(spark, tables_dir)
    return links.select("fetch_id", "link_ord", ft.trim_ws("href").alias("href"),
                        lk.resolve_href("href", "url").alias("target_url"))


def sub_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number texts of links labelled 'Chapter', only the first label replaced."""
    links = links_extract(spark, tables_dir).where(F.col("text").contains("Chapter"))
    return links.select("fetch_id", "link_ord", "text",
                        ft.sub_first("text", r"(?U)Chapter\W*(\w+)", "$1").alias("number_text"))


def hub_edition_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions listed by every good fetch of the schedule index page."""
    return pg.hub_edition_listing(read_crawl_pages(spark, tables_dir),
                                  read_editions(spark, tables_dir))


def link_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and chapter links followed to the current page of their target."""
    return pg.link_follow(read_crawl_pages(spark, tables_dir))


def missing_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and chapter links whose target has no good stored fetch."""
    crawl = read_crawl_pages(spark, tables_dir)
    return pg.missing_link_targets(crawl, _current(crawl))


def edition_base_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every registered edition has a usable stored base page."""
    return pg.edition_base_pages(read_editions(spark, tables_dir),
                                 read_crawl_pages(spark, tables_dir))


def site_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages reachable from each edition's base page, with link depth."""
    return pg.reachable_pages(read_editions(spark, tables_dir), read_crawl_pages(spark, tables_dir))


# ---- edition dimensions -----------------------------------------------------

def sections_roman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section dimension of every roman-layout edition."""
    secs = pe.sections(pe.ROMAN, read_editions(spark, tables_dir), read_crawl_pages(spark, tables_dir))
    return secs.select("edition_id", "section_href", F.col("section_number").cast("int"),
                       "section_name")


def sections_aspx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section dimension of every aspx-layout edition, numbers kept as text."""
    secs = pe.sections(pe.ASPX, read_editions(spark, tables_dir), read_crawl_pages(spark, tables_dir))
    return secs.select("edition_id", "section_href", "section_number", "section_name")


def _chapters(spark: SparkSession, tables_dir: str, spec: pe.LayoutSpec) -> DataFrame:
    _, chapters = pe.dimensions(spec, read_editions(spark, tables_dir),
                                read_crawl_pages(spark, tables_dir))
    return chapters


def chapters_roman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter dimension of every roman-layout edition."""
    return _chapters(spark, tables_dir, pe.ROMAN).select(
        "edition_id", "section_href", "chapter_href", "chapter_number", "chapter_name")


def chapters_aspx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter dimension of every aspx-layout edition (named chapters only)."""
    return _chapters(spark, tables_dir, pe.ASPX).select(
        "edition_id", "section_href", "chapter_href", "chapter_number", "chapter_name")


def chapter_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading order of the chapters of every edition."""
    parts = [_chapters(spark, tables_dir, spec).select("edition_id", "chapter_href", "chapter_ord")
             for spec in (pe.ROMAN, pe.ASPX)]
    return parts[0].unionByName(parts[1])


# ---- HTML tables ------------------------------------------------------------

def _chapter_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.parse_tables(_chapter_pages(_current_of(spark, tables_dir)), keep=["fetch_id"])


def html_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every table of the current chapter pages, before expansion."""
    return tb.table_cells(_chapter_tables(spark, tables_dir))


def html_table_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chapter table expanded into a rectangular grid (HTML table model)."""
    return tb.grid_rows(tb.table_grid(_chapter_tables(spark, tables_dir)))


def html_colspan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column spans expanded with array expressions, for tables without row spans."""
    tables = _chapter_tables(spark, tables_dir).where(~tb.has_rowspan())
    return tb.grid_rows(tb.colspan_grid(tables)).select("fetch_id", "table_ord", "row_ord", "cells")


def html_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape check of each chapter table."""
    return tb.table_check(_chapter_tables(spark, tables_dir))


def html_table_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter tables set aside because they need filling and filling is off."""
    _, quarantined = tb.split_by_check(_chapter_tables(spark, tables_dir), fill=False)
    return quarantined


def html_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every chapter table, with a duplicate-name flag."""
    return tb.table_header(tb.table_grid(_chapter_tables(spark, tables_dir)))


def positional_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of chapter tables named by position with the 16 schedule names."""
    named, _ = tb.name_by_position(tb.table_grid(_chapter_tables(spark, tables_dir)),
                                   tb.ROMAN_POSITIONAL, max_width=len(tb.ROMAN_POSITIONAL))
    return named


def positional_wide_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter tables wider than the 16 positional names, left out of naming."""
    _, wide = tb.name_by_position(tb.table_grid(_chapter_tables(spark, tables_dir)),
                                  tb.ROMAN_POSITIONAL, max_width=len(tb.ROMAN_POSITIONAL))
    return wide


def drop_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional rows without the spare x_ columns."""
    from schedkit.operators.shape import drop_matching as drop
    return drop(positional_names(spark, tables_dir), r"^x_\d+")


def html_tables(spark: SparkSession, tables_dir: str, dec: str = ",") -> DataFrame:
    """Every data cell of every table of all current pages, archived ones included, with its
    column's name and type; ``dec`` is the decimal mark.  Tables in which two columns have the same name are
    reported as a warning."""
    crawl = read_crawl_pages(spark, tables_dir).unionByName(read_table(spark, tables_dir, "archive_pages"))
    grids = materialize(tb.table_grid(tb.parse_tables(_current(crawl), keep=["fetch_id"])), "table-grids")
    repeated = tb.table_header(grids).where("duplicate_names").select("fetch_id", "table_ord")
    if examples := repeated.limit(5).collect():
        log.warning("%d tables have two columns of the same name, among them (fetch_id, table_ord) %s",
                    repeated.count(), [tuple(r) for r in examples])
    return tb.typed_cells(grids, dec)


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of each data column of each chapter table."""
    return tb.infer_types(tb.table_grid(_chapter_tables(spark, tables_dir)))


# ---- schedule lines and hierarchy ---------------------------------------------

def lines_roman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw schedule lines of roman-layout editions."""
    return _walk(spark, tables_dir, "roman").lines


def lines_aspx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw schedule lines of aspx-layout editions (seven positional names)."""
    return _walk(spark, tables_dir, "aspx").lines


def lines_aspx_wide_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """aspx chapter tables wider than seven columns, left out of the lines."""
    return _walk(spark, tables_dir, "aspx").wide_tables


def union_ragged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roman and aspx lines together, columns matched by name."""
    merged = tb.union_by_name([lines_roman(spark, tables_dir), lines_aspx(spark, tables_dir)])
    return merged.select(*LINE_KEYS, "reference_number", "statistical_code", "unit", "goods",
                         "rate", "tariff_concession_orders", "x_1", "x_2")


def dim_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roman lines with chapter and section numbers and names attached."""
    build = _walk(spark, tables_dir, "roman")
    chapters = build.chapters.select("edition_id", "chapter_href", "section_href",
                                     "chapter_number", "chapter_name")
    sections = build.sections.select("edition_id", "section_href", "section_number",
                                     "section_name")
    return (build.lines.select(*LINE_KEYS, "reference_number", "goods")
            .join(chapters, ["edition_id", "chapter_href"], "left")
            .join(sections, ["edition_id", "section_href"], "left")
            .select(*LINE_KEYS, "reference_number", "goods", "chapter_number", "chapter_name",
                    F.col("section_number").cast("int"), "section_name"))


def _roman_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_roman(spark, tables_dir)


def clean_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned goods text of every roman line."""
    return _roman_lines(spark, tables_dir).select(*LINE_KEYS, "goods",
                                                  ft.clean_goods("goods").alias("goods_clean"))


def sentence_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods text of every roman line in sentence case."""
    return _roman_lines(spark, tables_dir).select(
        *LINE_KEYS, "goods", ft.sentence_case("goods").alias("goods_sentence"))


def cap_words(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Goods text of every roman line with each word capitalised."""
    return _roman_lines(spark, tables_dir).select(
        *LINE_KEYS, "goods", ft.cap_words("goods", strict).alias("goods_words"))


def clean_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference numbers of roman lines with every non-word character removed."""
    return _roman_lines(spark, tables_dir).select(
        *LINE_KEYS, "reference_number", fc.clean_code("reference_number").alias("code_clean"))


def pad_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned codes right-padded with zeros to eight characters."""
    return clean_code(spark, tables_dir).select(*LINE_KEYS, "code_clean",
                                                fc.pad_code("code_clean").alias("code8"))


def code_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heading, 5-digit and 6-digit prefixes of each padded code."""
    return ps.with_prefixes(pad_code(spark, tables_dir)).select(
        *LINE_KEYS, "code8", "heading_code", "sub5_code", "sub6_code")


def roman_numeral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every distinct section link text of roman base pages."""
    links = pe.section_links(pe.ROMAN, read_editions(spark, tables_dir),
                             read_crawl_pages(spark, tables_dir))
    texts = links.select("text").distinct()
    return texts.select("text", fc.roman_value("text").alias("value"))


def _roman_hierarchy(spark: SparkSession, tables_dir: str, reset: bool = False):
    build = _walk(spark, tables_dir, "roman")
    fn = ps.hierarchy_names_reset if reset else ps.hierarchy_names
    return build, fn(pe.written_lines(build), build.chapters)


def hierarchy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heading, 5-digit and 6-digit names carried forward over roman lines."""
    _, hier = _roman_hierarchy(spark, tables_dir)
    return hier.select(*LINE_KEYS, "code8", "heading_name", "sub5_name", "sub6_name")


def hierarchy_names_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level names carried forward only within their own parent code."""
    _, hier = _roman_hierarchy(spark, tables_dir, reset=True)
    return hier.select(*LINE_KEYS, "code8", "heading_name", "sub5_name", "sub6_name")


def commodity_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity path of every roman line."""
    _, hier = _roman_hierarchy(spark, tables_dir)
    return hier.select(*LINE_KEYS, ps.commodity_name().alias("commodity_name"))


def leaf_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-digit leaf lines of roman editions with their carried names."""
    _, hier = _roman_hierarchy(spark, tables_dir)
    return ps.leaf_lines(hier).select(
        *LINE_KEYS, fc.digits_int("code8").alias("reference_number"), "statistical_code",
        "unit", ft.collapse_ws("rate").alias("rate"), "heading_name", "sub5_name", "sub6_name")


# ---- extra codes ----------------------------------------------------------------

def trim_ws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter numbers of extra-code lines trimmed of spaces, tabs and line breaks."""
    extra = read_extra_codes(spark, tables_dir)
    return extra.select("source_file", "line_no",
                        ft.trim_ws("chapter_number").alias("chapter_number_trim"))


def mutate_at_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 'number' column of the extra-code lines cast to int."""
    typed = px.cast_number_columns(px.as_text(read_extra_codes(spark, tables_dir)))
    return typed.select("source_file", "line_no", *px.number_columns(typed.columns[2:]))


def drop_na_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed extra-code lines with no NULL number."""
    return px.drop_null_numbers(mutate_at_numbers(spark, tables_dir))


def extra_codes_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, typed extra-code lines."""
    good, _ = px.load(read_extra_codes(spark, tables_dir))
    return good


def extra_codes_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra-code lines set aside, with the failing column."""
    _, bad = px.load(read_extra_codes(spark, tables_dir))
    return bad


def extra_codes_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra-code keys on several lines of one file with different content."""
    return px.conflicts(read_extra_codes(spark, tables_dir))


# ---- crawl health -----------------------------------------------------------------

def crawl_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches by outcome per day."""
    return pc.status_daily(read_crawl_pages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches stored more than a day late, and whether a newer fetch was stored first."""
    return pc.late_arrivals(read_crawl_pages(spark, tables_dir))


def page_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a page's content over time."""
    return pc.page_revisions(read_crawl_pages(spark, tables_dir))


def approx_page_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of page size per edition and kind."""
    return pc.page_size_quantiles(read_crawl_pages(spark, tables_dir))


def approx_distinct_urls_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct URLs fetched per month."""
    return pc.distinct_urls_monthly(read_crawl_pages(spark, tables_dir))


# ---- fill-down over the event log -----------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Event times are stored without a zone and are UTC wall-clock times; shift
    # them to the session zone before the cast so the instant is the same in
    # any session time zone.
    ts = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts")).cast("timestamp")
    return read_table(spark, tables_dir, "events").select(
        "event_id", ts.alias("ts"), "event_type", "value")


def signup_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the value it observed (``observed``), NULL for all but signups."""
    return _events(spark, tables_dir).select(
        "event_id", "ts", F.when(F.col("event_type") == "signup", F.col("value")).cast("double").alias("observed"))


def carry_forward_events(spark: SparkSession, tables_dir: str, n_buckets: int | None = None
                         ) -> DataFrame:
    """Last signup value carried forward over the whole event log in time order.

    The log is cut into ranges of similar size by range partitioning, so the
    carry never runs in a single task.
    """
    events = _events(spark, tables_dir)
    n = n_buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_buckets(events, ["ts", "event_id"], n)
    signup = F.when((F.col("event_type") == "signup") & F.col("value").isNotNull(), F.col("value"))
    out = carry_forward(ranged, {"last_signup_value": signup}, order=["ts", "event_id"],
                        bucket="bucket")
    return out.select("event_id", "ts", "last_signup_value")


# ---- finished schedules and the stored dataset ------------------------------------------

def build_schedule_roman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished typed schedule of every roman-layout edition, plus its extra-code lines."""
    editions = read_editions(spark, tables_dir).where(F.col("layout") == "roman")
    schedule = pb.layout_schedule(pe.ROMAN, editions, read_crawl_pages(spark, tables_dir))
    return pb.append_extra(schedule, pb.extra_lines(editions, read_extra_codes(spark, tables_dir)))


def build_schedule_aspx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished schedule of every aspx-layout edition, codes and numbers kept as text."""
    editions = read_editions(spark, tables_dir).where(F.col("layout") == "aspx")
    return pb.layout_schedule(pe.ASPX, editions, read_crawl_pages(spark, tables_dir))


def append_extra_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edition's built rows (both layouts, roman types) with its extra-code lines."""
    return pb.typed_schedule(read_editions(spark, tables_dir), read_crawl_pages(spark, tables_dir),
                             read_extra_codes(spark, tables_dir))


def _with_archive(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The editions of the registry (series_id NULL) and of the archive, and the page fetches of both."""
    editions = read_table(spark, tables_dir, "archive_editions").unionByName(
        read_editions(spark, tables_dir), allowMissingColumns=True)
    crawl = read_crawl_pages(spark, tables_dir).unionByName(read_table(spark, tables_dir, "archive_pages"))
    return editions, crawl


def named_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the schedule of every edition, archived ones included, as the table
    ``schedule_<year>_<edition_id>``, and read all of them back by name."""
    editions, crawl = _with_archive(spark, tables_dir)
    return pn.read_named(spark, pn.publish(spark, editions.drop("series_id"), crawl, read_extra_codes(spark, tables_dir)))


def _store(spark: SparkSession, store_root: str | None) -> pb.ScheduleStore:
    return pb.ScheduleStore(store_root or run_dir(spark, "schedule-store"))


def build_all_editions(spark: SparkSession, tables_dir: str, store_root: str | None = None
                       ) -> DataFrame:
    """Build every registered edition into the versioned dataset and read it back.

    Without ``store_root`` a fresh folder under the session's checkpoint folder
    is used.
    """
    return pb.build_all_editions(spark, read_editions(spark, tables_dir),
                                 read_crawl_pages(spark, tables_dir),
                                 read_extra_codes(spark, tables_dir), _store(spark, store_root))


def refresh_changed_editions(spark: SparkSession, tables_dir: str, store_root: str) -> DataFrame:
    """Rebuild the editions of the store at ``store_root`` whose pages changed and
    upsert them; returns the report of rebuilt editions."""
    return pb.refresh_changed_editions(spark, read_editions(spark, tables_dir),
                                       read_crawl_pages(spark, tables_dir),
                                       read_extra_codes(spark, tables_dir),
                                       pb.ScheduleStore(store_root))


def _schedules(spark: SparkSession, tables_dir: str, store_root: str | None) -> DataFrame:
    """The stored schedules at ``store_root``; without one, all editions are built and stored first."""
    if store_root is None:
        return build_all_editions(spark, tables_dir)
    return pb.read_store(spark, pb.ScheduleStore(store_root))


def edition_diff(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Codes added, removed and changed between consecutive editions of the stored schedules."""
    return pb.edition_diff(_schedules(spark, tables_dir, store_root), read_editions(spark, tables_dir))


def code_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest successor of every code that an edition dropped, for the registry's editions and every archived series."""
    editions, crawl = _with_archive(spark, tables_dir)
    lines = pr.edition_lines(editions, crawl, read_extra_codes(spark, tables_dir))
    codes = materialize(pr.edition_codes(lines), "edition-codes")
    return pr.code_concordance(codes, pb.edition_sequence(editions, codes))


def chapter_redline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each archived edition kept, added and removed in every chapter; also writes the redline itself."""
    editions = read_table(spark, tables_dir, "archive_editions")
    lines = materialize(rl.chapter_lines(editions, read_table(spark, tables_dir, "archive_pages")), "chapter-lines")
    marked = materialize(rl.redline(lines, pb.edition_sequence(editions, lines)), "redline")
    return rl.redline_counts(marked)


def nearest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code of ``code_lookups`` as typed, with its line or nearest parent in every archived edition."""
    lines = pl.coded_lines(read_table(spark, tables_dir, "archive_editions"), read_table(spark, tables_dir, "archive_pages"))
    return pl.nearest_lines(read_table(spark, tables_dir, "code_lookups"), lines)


def rate_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate history of every leaf code over the fetches of its chapter page."""
    return pb.rate_change_history(read_editions(spark, tables_dir),
                                  read_crawl_pages(spark, tables_dir))


def schedule_code_search(spark: SparkSession, tables_dir: str, codes: DataFrame | None = None,
                         store_root: str | None = None) -> DataFrame:
    """Commodity path, unit and rate of reference numbers in every stored edition.

    Without ``codes`` the reference numbers of the extra-code files are looked
    up, in whatever notation they were written.
    """
    if codes is None:
        codes = read_extra_codes(spark, tables_dir).select("reference_number")
    return pb.code_lookup(_schedules(spark, tables_dir, store_root), codes)


# ---- writing and reading back -------------------------------------------------------------

def csv_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Extra-code lines written as header CSV and read back with every column as text.

    ``path`` (a folder that must not exist yet) defaults to a new folder under
    the shared folder.
    """
    extra = read_extra_codes(spark, tables_dir)
    target = path or run_dir(spark, "extra-codes-csv")
    write_csv_text(extra, target)
    back = read_csv_text(spark, target, extra.columns)
    return back.select("source_file", "line_no", "section_number", "reference_number", "rate")


def dataset_roundtrip(spark: SparkSession, tables_dir: str,
                      table_name: str = "editions_by_layout") -> DataFrame:
    """The edition registry written as a dataset partitioned by layout and read back by name.

    Each run writes a new folder under the shared folder; overwrite mode then
    points the table name at it, so writing twice never doubles rows and no
    earlier file is deleted.
    """
    editions = read_editions(spark, tables_dir)
    target = run_dir(spark, table_name)
    (editions.write.mode("overwrite").partitionBy("layout").format("parquet")
     .option("path", target).saveAsTable(table_name))
    return spark.table(table_name).select(*editions.columns)


def intermediate_dumps(spark: SparkSession, tables_dir: str, dump_root: str | None = None
                       ) -> DataFrame:
    """Write sections, chapters, lines and schedule of every edition as CSV after each build
    stage, one set of dumps per layout; returns (stage, path, n_rows) read back from them."""
    root = dump_root or run_dir(spark, "dumps")
    stages = {}
    for layout, spec in pe.LAYOUTS.items():
        build = _walk(spark, tables_dir, layout)
        lines = pe.written_lines(build)
        names = ps.hierarchy_names(lines, build.chapters, clean=spec.clean_code)
        stages |= {f"{layout}/sections": build.sections, f"{layout}/chapters": build.chapters,
                   f"{layout}/lines": lines,
                   f"{layout}/schedule": ps.finished_schedule(spec, build, names)}
    counts = []
    for stage, df in stages.items():
        path = f"{root}/{stage}"
        write_csv_text(df, path)
        back = read_csv_text(spark, path, df.columns)
        counts.append(back.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                      .select(F.lit(stage).alias("stage"), F.lit(path).alias("path"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def crawl_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Stream page fetches into an always-current page table and read it.

    ``source`` is a folder where Parquet files of fetches arrive; by default
    the ``crawl_pages`` table of ``tables_dir`` is streamed.  The query runs
    until all available files are processed.  Run it again with the same
    ``root`` after new files arrive and it resumes from its checkpoint.
    """
    paths = sc.IngestPaths(root or run_dir(spark, "ingest"))
    schema = read_crawl_pages(spark, tables_dir).schema
    if source is None:
        # A stream cannot start from the path of a single file; as a pattern it finds a file as well as a folder of files.
        folder = tables_dir.rstrip("/")
        fetches = sc.fetch_stream(spark, f"{folder}/crawl_pages.{{parquet}}", schema, max_files_per_trigger, base_path=folder)
    else:
        fetches = sc.fetch_stream(spark, source, schema, max_files_per_trigger)
    sc.start_ingest(fetches, paths).awaitTermination()
    return sc.read_current(spark, paths)
