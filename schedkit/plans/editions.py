"""Walk each stored edition site: base page -> sections -> chapters -> schedule lines.

The two site layouts differ only in parameters, held by ``LayoutSpec``:
link patterns, whether link texts are trimmed, where chapter links sit, how
numbers are read from link texts, how codes are cleaned and how table
columns are named.  Following links is a join of the resolved hrefs with the
crawl store: each step reads the current pages of its own URLs only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.functions.codes import (
    clean_code, clean_code_dots, digits_int, is_roman, is_roman_sql, roman_value, roman_value_sql,
)
from schedkit.functions.text import sub_first, trim_ws
from schedkit.operators import links as lk
from schedkit.operators import tables as tb
from schedkit.session import materialize
from schedkit.sources.pages import CURRENT_PAGES_SQL, current_pages


def _roman_section_number(text: Column) -> Column:
    return roman_value(text)


def _aspx_section_number(text: Column) -> Column:
    return sub_first(text, r"(?U)Section\W*(\w+)", "$1")


def _roman_chapter_number(text: Column) -> Column:
    return digits_int(F.regexp_replace(text, r"(?i)^chapter\s*([0-9]+)", "$1"))


def _aspx_chapter_number(text: Column) -> Column:
    return sub_first(text, r"(?U)Chapter\W*(\w+)", "$1")


@dataclass(frozen=True)
class LayoutSpec:
    """How one site layout is read."""

    layout: str
    section_href: str
    section_is_number: object
    section_number: object
    trim_links: bool
    chapter_in_container: bool
    chapter_href: str
    chapter_is_number: object
    chapter_number: object
    reject_chapter_texts: tuple = ()
    require_chapter_name: bool = False
    positional_names: list = field(default_factory=list)
    max_table_width: int | None = None
    numbers_as_int: bool = True
    clean_code: Callable[[str], Column] = clean_code


ROMAN = LayoutSpec(
    layout="roman",
    section_href=lk.SECTION_HREF_ROMAN,
    section_is_number=lambda t: is_roman(t),
    section_number=_roman_section_number,
    trim_links=True,
    chapter_in_container=True,
    chapter_href=lk.CHAPTER_HREF_ROMAN,
    chapter_is_number=lambda t: t.rlike(lk.CHAPTER_LABEL_ROMAN),
    chapter_number=_roman_chapter_number,
    positional_names=tb.ROMAN_POSITIONAL[:6],
    max_table_width=None,
    numbers_as_int=True,
)

ASPX = LayoutSpec(
    layout="aspx",
    section_href=lk.SECTION_HREF_ASPX,
    section_is_number=lambda t: t.rlike(lk.SECTION_LABEL),
    section_number=_aspx_section_number,
    trim_links=False,
    chapter_in_container=False,
    chapter_href=lk.CHAPTER_HREF_ASPX,
    chapter_is_number=lambda t: t.rlike(lk.CHAPTER_LABEL),
    chapter_number=_aspx_chapter_number,
    reject_chapter_texts=(lk.BLANK_TEXT, lk.DIGITS_TEXT, lk.JUNK_TEXT),
    require_chapter_name=True,
    positional_names=tb.ASPX_POSITIONAL,
    max_table_width=len(tb.ASPX_POSITIONAL),
    numbers_as_int=False,
    clean_code=clean_code_dots,
)

LAYOUTS = {"roman": ROMAN, "aspx": ASPX}


def _typed(flag: Column) -> Column:
    return F.when(F.coalesce(flag, F.lit(False)), "number").otherwise("name")


def _drop_ambiguous_editions(wide: DataFrame) -> DataFrame:
    """An edition where one target carries two different texts of one type gives no rows.

    A window over the edition's link targets (one row per section or chapter)
    rather than a self-join, so the links are parsed once.
    """
    bad = F.max(F.col("ambiguous").cast("int")).over(Window.partitionBy("edition_id"))
    return wide.withColumn("__bad", bad).where(F.col("__bad") == 0).drop("__bad", "ambiguous")


def base_pages(spec: LayoutSpec, editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Current base page of every edition of the layout (exact URL match)."""
    eds = (editions.where(F.col("layout") == spec.layout)
           .select("edition_id", F.col("base_url").alias("url")))
    return (eds.join(current_pages(crawl, eds).select("url", "fetch_id", "html"), "url")
            .select("edition_id", "url", "fetch_id", "html"))


def section_links(spec: LayoutSpec, editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Section links of each edition's base page, typed as number or name.

    Columns: edition_id, page_url, href, text, type.
    """
    links = lk.extract_links(base_pages(spec, editions, crawl), keep=["edition_id", "url"])
    href = trim_ws("href") if spec.trim_links else F.col("href")
    text = trim_ws("text") if spec.trim_links else F.col("text")
    links = links.select("edition_id", F.col("url").alias("page_url"),
                         href.alias("href"), text.alias("text"))
    links = links.where(F.col("href").rlike(spec.section_href))
    return links.withColumn("type", _typed(spec.section_is_number(F.col("text"))))


def sections(spec: LayoutSpec, editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Section dimension: edition_id, section_href, section_number, section_name, section_url.

    ``section_url`` is the absolute URL of the section page (href resolved
    against the base page).
    """
    links = section_links(spec, editions, crawl).distinct()
    wide = lk.spread_pairs(links, ["edition_id", "page_url", "href"], "type", "text",
                           ["number", "name"])
    wide = _drop_ambiguous_editions(wide)
    return wide.select(
        "edition_id", F.col("href").alias("section_href"),
        spec.section_number(F.col("number")).alias("section_number"),
        F.col("name").alias("section_name"),
        lk.resolve_href(F.col("href"), F.col("page_url")).alias("section_url"))


def chapter_links(spec: LayoutSpec, sections_df: DataFrame, crawl: DataFrame) -> DataFrame:
    """Chapter links of each section page, filtered and typed.

    Columns: edition_id, section_href, page_url, href, text, type.
    """
    current = current_pages(crawl, sections_df.select(F.col("section_url").alias("url")))
    pages = (sections_df.select("edition_id", "section_href", "section_url")
             .join(current.select(F.col("url").alias("section_url"), "fetch_id", "html"),
                   "section_url", "inner"))
    links = lk.extract_links(pages, keep=["edition_id", "section_href", "section_url"])
    if spec.chapter_in_container:
        links = links.where("in_container")
    href = trim_ws("href") if spec.trim_links else F.col("href")
    text = trim_ws("text") if spec.trim_links else F.col("text")
    links = links.select("edition_id", "section_href", F.col("section_url").alias("page_url"),
                         href.alias("href"), text.alias("text"))
    links = links.where(F.col("href").rlike(spec.chapter_href))
    if spec.reject_chapter_texts:
        links = lk.reject_matching(links, "text", *spec.reject_chapter_texts)
    return links.withColumn("type", _typed(spec.chapter_is_number(F.col("text"))))


def chapters(spec: LayoutSpec, sections_df: DataFrame, crawl: DataFrame) -> DataFrame:
    """Chapter dimension: edition_id, section_href, chapter_href, chapter_number,
    chapter_name, chapter_url.

    One row per (edition_id, chapter_href): of a chapter that several section pages
    list, the first section in order of href is kept.
    """
    links = chapter_links(spec, sections_df, crawl).distinct()
    wide = lk.spread_pairs(links, ["edition_id", "section_href", "page_url", "href"], "type",
                           "text", ["number", "name"])
    wide = _drop_ambiguous_editions(wide)
    if spec.require_chapter_name:
        wide = wide.where(F.col("name").isNotNull())
    first = (wide.groupBy("edition_id", "href")
             .agg(F.min(F.struct("section_href", "page_url", "number", "name")).alias("c")))
    return first.select(
        "edition_id", "c.section_href", F.col("href").alias("chapter_href"),
        spec.chapter_number(F.col("c.number")).alias("chapter_number"),
        F.col("c.name").alias("chapter_name"),
        lk.resolve_href(F.col("href"), F.col("c.page_url")).alias("chapter_url"))


def chapter_order(chapters_df: DataFrame) -> DataFrame:
    """Reading order of the chapters of each edition: by chapter_number (its own
    type: integers for roman sites, text by code point for aspx sites), NULL
    last, ties by chapter_href.  Adds chapter_ord (1-based)."""
    w = Window.partitionBy("edition_id").orderBy(F.col("chapter_number").asc_nulls_last(),
                                                 F.col("chapter_href").asc_nulls_last())
    return chapters_df.withColumn("chapter_ord", F.row_number().over(w).cast("int"))


def chapter_tables(chapters_df: DataFrame, crawl: DataFrame) -> DataFrame:
    """Parsed tables of each chapter's current page, tagged with edition_id, chapter_href."""
    current = current_pages(crawl, chapters_df.select(F.col("chapter_url").alias("url")))
    pages = (chapters_df.select("edition_id", "chapter_href", "chapter_url")
             .join(current.select(F.col("url").alias("chapter_url"), "fetch_id", "html"),
                   "chapter_url", "inner"))
    return tb.parse_tables(pages, keep=["edition_id", "chapter_href", "fetch_id"])


def lines_from_tables(spec: LayoutSpec, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw schedule lines (cells named by position) and the report of tables too wide.

    Lines: edition_id, chapter_href, table_ord, row_ord, positional columns.
    """
    grid = tb.table_grid(tables)
    named, wide = tb.name_by_position(grid, spec.positional_names, spec.max_table_width)
    lines = named.select("edition_id", "chapter_href", "table_ord", "row_ord",
                         *spec.positional_names)
    return lines, wide


@dataclass
class EditionBuild:
    """Dimensions and raw lines of every edition of one layout."""

    spec: LayoutSpec
    sections: DataFrame
    chapters: DataFrame
    lines: DataFrame
    wide_tables: DataFrame


def dimensions(spec: LayoutSpec, editions: DataFrame, crawl: DataFrame
               ) -> tuple[DataFrame, DataFrame]:
    """Sections, and chapters with their order, of every edition of the layout.

    Both are a few rows per edition that every later step joins, so they are written once
    to the session's shared folder and read back.
    """
    secs = materialize(sections(spec, editions, crawl), f"sections-{spec.layout}")
    return secs, materialize(chapter_order(chapters(spec, secs, crawl)), f"chapters-{spec.layout}")


def walk_editions(spec: LayoutSpec, editions: DataFrame, crawl: DataFrame) -> EditionBuild:
    """Sections, chapters and raw lines of every edition of the layout.

    Only pages that the walk reaches are read from ``crawl``.  Lines are parsed when they are
    used; a caller that uses them more than once writes them first (``written_lines``).
    """
    secs, chaps = dimensions(spec, editions, crawl)
    lines, wide = lines_from_tables(spec, chapter_tables(chaps, crawl))
    return EditionBuild(spec, secs, chaps, lines, wide)


def written_lines(build: EditionBuild) -> DataFrame:
    """The raw lines, parsed once and written to the shared folder for several uses."""
    return materialize(build.lines, f"lines-{build.spec.layout}")


# Reference SQL of the dimension jobs over the tables ``crawl_pages`` and
# ``editions``, built on the anchor extraction in plain SQL.
def _trimmed(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def _base_links_sql(layout: str) -> str:
    """edition_id, href, text of every link of the current base page of each edition."""
    base = (f"SELECT e.edition_id, c.fetch_id, c.url, c.html FROM editions e "
            f"JOIN ({CURRENT_PAGES_SQL}) c ON c.url = e.base_url WHERE e.layout = '{layout}'")
    return f"""
SELECT b.edition_id, b.url AS page_url, l.href, l.text
FROM ({base}) b
JOIN ({lk.anchors_sql("SELECT DISTINCT fetch_id, url, html FROM (" + base + ") x")}) l
  ON l.fetch_id = b.fetch_id
"""


def _spread_sql(typed: str, keys: str, number: str, name: str = "text") -> str:
    """One row per keys with its number and name values; editions where a key has
    two different texts of one type give no rows."""
    return f"""
WITH typed AS ({typed}),
bad AS (SELECT DISTINCT edition_id FROM typed GROUP BY {keys}, type
        HAVING count(DISTINCT text) > 1)
SELECT {keys}, max(CASE WHEN type = 'number' THEN {number} END) AS number_value,
       max(CASE WHEN type = 'name' THEN {name} END) AS name_value
FROM typed WHERE edition_id NOT IN (SELECT edition_id FROM bad)
GROUP BY {keys}
"""


_ROMAN_SECTION_LINKS_SQL = f"""
SELECT DISTINCT edition_id, page_url, {_trimmed("href")} AS href, {_trimmed("text")} AS text
FROM ({_base_links_sql("roman")}) l
WHERE regexp_matches({_trimmed("href")}, '(?i)section-[mdclxvi]+$')
"""

SECTIONS_ROMAN_SQL = f"""
SELECT edition_id, href AS section_href, number_value AS section_number,
       name_value AS section_name
FROM ({_spread_sql(
    f"SELECT *, CASE WHEN {is_roman_sql('text')} THEN 'number' ELSE 'name' END AS type "
    f"FROM ({_ROMAN_SECTION_LINKS_SQL}) s",
    "edition_id, page_url, href", roman_value_sql("text"))}) w
"""

ROMAN_NUMERAL_SQL = f"""
SELECT DISTINCT text, {roman_value_sql("text")} AS value FROM ({_ROMAN_SECTION_LINKS_SQL}) s
"""

SECTIONS_ASPX_SQL = f"""
SELECT edition_id, href AS section_href, number_value AS section_number,
       name_value AS section_name
FROM ({_spread_sql(
    "SELECT DISTINCT edition_id, page_url, href, text, "
    "CASE WHEN coalesce(regexp_matches(text, '(?i)section\\W*\\w'), false) "
    "THEN 'number' ELSE 'name' END AS type "
    f"FROM ({_base_links_sql('aspx')}) l WHERE regexp_matches(href, 'section-[0-9]+\\.aspx')",
    "edition_id, page_url, href", "regexp_replace(text, 'Section\\W*(\\w+)', '\\1')")}) w
"""

def _section_pages_sql(sections: str, in_container: bool) -> str:
    html = lk.DL_HORIZONTAL_SQL.replace("html", "c.html") if in_container else "c.html"
    return (f"SELECT s.edition_id, s.section_href, c.fetch_id, c.url, {html} AS html "
            f"FROM ({sections}) s JOIN editions e ON e.edition_id = s.edition_id "
            f"JOIN ({CURRENT_PAGES_SQL}) c "
            f"ON c.url = {lk.resolved_sql('s.section_href', 'e.base_url')}")


def _chapter_links_sql(sections: str, in_container: bool) -> str:
    pages = _section_pages_sql(sections, in_container)
    return f"""
SELECT p.edition_id, p.section_href, p.url AS page_url, l.href, l.text
FROM ({pages}) p
JOIN ({lk.anchors_sql("SELECT DISTINCT fetch_id, url, html FROM (" + pages + ") x")}) l
  ON l.fetch_id = p.fetch_id
"""


CHAPTERS_ROMAN_SQL = f"""
SELECT edition_id, section_href, href AS chapter_href, number_value AS chapter_number,
       name_value AS chapter_name
FROM ({_spread_sql(
    f"SELECT DISTINCT edition_id, section_href, page_url, {_trimmed('href')} AS href, "
    f"{_trimmed('text')} AS text, "
    f"CASE WHEN regexp_matches({_trimmed('text')}, '(?i)chapter\\s*[0-9]+') "
    "THEN 'number' ELSE 'name' END AS type "
    f"FROM ({_chapter_links_sql(SECTIONS_ROMAN_SQL, True)}) l "
    f"WHERE regexp_matches({_trimmed('href')}, '(?i)chapter-[0-9]+$')",
    "edition_id, section_href, page_url, href",
    "TRY_CAST(regexp_extract(text, '(?i)^chapter\\s*([0-9]+)$', 1) AS INTEGER)")}) w
"""

CHAPTERS_ASPX_SQL = f"""
SELECT edition_id, section_href, href AS chapter_href, number_value AS chapter_number,
       name_value AS chapter_name
FROM ({_spread_sql(
    "SELECT DISTINCT edition_id, section_href, page_url, href, text, "
    "CASE WHEN coalesce(regexp_matches(text, '(?i)chapter\\W*\\w'), false) "
    "THEN 'number' ELSE 'name' END AS type "
    f"FROM ({_chapter_links_sql(SECTIONS_ASPX_SQL, False)}) l "
    "WHERE regexp_matches(href, 'chapter-[0-9]+\\.aspx$') "
    "AND NOT coalesce(regexp_matches(text, '^\\s*$') OR regexp_matches(text, '^[0-9]+$') "
    "OR regexp_matches(text, '^tariff_chapters\\W*[0-9]+'), false)",
    "edition_id, section_href, page_url, href",
    "regexp_replace(text, 'Chapter\\W*(\\w+)', '\\1')")}) w
WHERE name_value IS NOT NULL
"""

CHAPTER_ORDER_SQL = f"""
SELECT edition_id, chapter_href,
       CAST(row_number() OVER (PARTITION BY edition_id
                               ORDER BY chapter_number ASC NULLS LAST, chapter_href) AS INTEGER)
         AS chapter_ord
FROM ({CHAPTERS_ROMAN_SQL}) r
UNION ALL
SELECT edition_id, chapter_href,
       CAST(row_number() OVER (PARTITION BY edition_id
                               ORDER BY chapter_number ASC NULLS LAST, chapter_href) AS INTEGER)
         AS chapter_ord
FROM ({CHAPTERS_ASPX_SQL}) a
"""
