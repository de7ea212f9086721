"""Hyperlinks as rows: extraction, resolution, filters, typing and key/value spread."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedkit.functions.codes import is_roman, is_roman_sql
from schedkit.functions.text import trim_ws
from schedkit.operators.html_parse import links_from_batches
from schedkit.sources.pages import CURRENT_PAGES_SQL

LINK_STRUCT = T.StructType([
    T.StructField("link_ord", T.IntegerType()), T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("in_container", T.BooleanType()),
])

# Link patterns of the two site layouts.  ``\z`` is the very end of the text
# (a Java ``$`` would also match before a final line break).
SECTION_HREF_ANY = r"(?i)section-([mdclxvi]+|[0-9]+)(\.aspx)?\z"
CHAPTER_HREF_ANY = r"(?i)chapter-[0-9]+(\.aspx)?\z"
SECTION_HREF_ROMAN = r"(?i)section-[mdclxvi]+\z"
SECTION_HREF_ASPX = r"section-[0-9]+\.aspx"
CHAPTER_HREF_ROMAN = r"(?i)chapter-[0-9]+\z"
CHAPTER_HREF_ASPX = r"chapter-[0-9]+\.aspx\z"

# Link texts that label a number rather than name a target.
SECTION_LABEL = r"(?iU)section\W*\w"
CHAPTER_LABEL = r"(?iU)chapter\W*\w"
CHAPTER_LABEL_ROMAN = r"(?i)chapter\s*[0-9]+"

# Chapter link texts rejected on aspx pages: blank (empty or white space
# only), all ASCII digits, or the leftover 'tariff_chapters <n>' junk.
BLANK_TEXT = r"\A\s*\z"
DIGITS_TEXT = r"\A[0-9]+\z"
JUNK_TEXT = r"\Atariff_chapters\W*[0-9]+"


def extract_links(pages: DataFrame, keep: list[str] | tuple = ("fetch_id", "url")) -> DataFrame:
    """Every ``<a href>`` of every page in document order.

    ``pages`` holds an ``html`` column; the ``keep`` columns are carried onto
    each link row inside the same task, so no join back is needed.  Output:
    keep columns, link_ord (1-based), href, text (both entity-decoded,
    untrimmed), in_container (inside a ``dl.dl-horizontal``).
    """
    keep = list(keep)
    schema = T.StructType([pages.schema[k] for k in keep] + LINK_STRUCT.fields)
    return pages.select(*keep, "html").mapInArrow(partial(links_from_batches, keep=keep), schema)


def site_root(url) -> Column:
    """Scheme, '://' and authority of an absolute URL (``https://host:port``)."""
    u = F.col(url) if isinstance(url, str) else url
    root = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    return F.when(root != "", root)


def resolve_href(href, page_url) -> Column:
    """Absolute URL of a link: absolute http(s) hrefs stay, '/' paths join the page's
    scheme and host; anything else (relative, fragment, mailto, empty) is NULL."""
    h = trim_ws(href)
    return (F.when(h.startswith("http://") | h.startswith("https://"), h)
            .when(h.startswith("/"), F.concat(site_root(page_url), h)))


def reject_matching(df: DataFrame, column: str, *patterns: str) -> DataFrame:
    """Drop rows whose column matches any pattern; NULL never matches, so it stays."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(F.col(column).rlike(p), F.lit(False))
    return df.where(~cond)


def link_kind(href) -> Column:
    """'section' or 'chapter' for hrefs of either layout, else NULL."""
    h = trim_ws(href)
    return (F.when(h.rlike(SECTION_HREF_ANY), "section")
            .when(h.rlike(CHAPTER_HREF_ANY), "chapter"))


def link_type(kind, text) -> Column:
    """'number' when the text labels a number, else 'name' (NULL text is a name)."""
    k = F.col(kind) if isinstance(kind, str) else kind
    t = F.col(text) if isinstance(text, str) else text
    number = F.when(k == "section", is_roman(t) | t.rlike(SECTION_LABEL)).otherwise(
        t.rlike(CHAPTER_LABEL))
    return F.when(F.coalesce(number, F.lit(False)), "number").otherwise("name")


def which_link(links: DataFrame, pattern: str = "^Chapter") -> DataFrame:
    """Positions of links whose text matches ``pattern`` anywhere, case-sensitive."""
    return links.where(F.coalesce(F.col("text").rlike(pattern), F.lit(False))).select(
        "fetch_id", "link_ord")


def spread_pairs(rows: DataFrame, keys: list[str], key: str, value: str,
                 levels: list[str]) -> DataFrame:
    """Long -> wide on a key/value pair with a uniqueness guard, in one aggregation.

    ``rows`` are (keys, key, value) records.  One row per ``keys`` with one
    column per level (NULL where absent) and ``ambiguous`` = some level holds
    two different values.  Comparing the smallest and largest value of each
    level detects that without collecting the values of a group.
    """
    aggs = []
    for lvl in levels:
        v = F.when(F.col(key) == lvl, F.col(value))
        aggs += [F.min(v).alias(f"{lvl}__lo"), F.max(v).alias(f"{lvl}__hi")]
    wide = rows.groupBy(*keys).agg(*aggs)
    ambiguous = reduce(lambda a, b: a | b,
                       [F.coalesce(F.col(f"{lvl}__lo") != F.col(f"{lvl}__hi"), F.lit(False))
                        for lvl in levels])
    return wide.select(*keys, *[F.col(f"{lvl}__lo").alias(lvl) for lvl in levels],
                       ambiguous.alias("ambiguous"))


def spread_conflicts(rows: DataFrame, keys: list[str], key: str, value: str) -> DataFrame:
    """(keys, key, n_values) where one level of a key holds several distinct values."""
    return (rows.groupBy(*keys, key).agg(F.count_distinct(value).cast("bigint").alias("n_values"))
            .where(F.col("n_values") > 1))


def anchors_sql(pages: str) -> str:
    """Links of pages in plain SQL; ``pages`` is a query giving fetch_id, url, html.

    Every <a ...>...</a> with an href, outside <script> and <style>, in
    document order; href and text with the common entities decoded and inner
    tags removed from the text.  It holds for well-formed anchors with
    double-quoted hrefs, which is what the crawled sites serve; the parser
    above also handles malformed markup.
    """
    return f"""
WITH anchors AS (
  SELECT fetch_id, url,
         regexp_extract_all(
           regexp_replace(html, '(?is)<(script|style)[^>]*>.*?</(script|style)>', '', 'g'),
           '(?is)<a\\s[^>]*>.*?</a>') AS found
  FROM ({pages}) p),
numbered AS (
  SELECT fetch_id, url, generate_subscripts(found, 1) AS pos, unnest(found) AS anchor
  FROM anchors),
with_href AS (
  SELECT fetch_id, url, anchor,
         row_number() OVER (PARTITION BY fetch_id ORDER BY pos) AS link_ord
  FROM numbered WHERE regexp_matches(anchor, '(?is)^<a\\s[^>]*href=')),
parts AS (
  SELECT fetch_id, url, link_ord,
         regexp_extract(anchor, '(?is)^<a\\s[^>]*href="([^"]*)"', 1) AS href,
         regexp_replace(regexp_extract(anchor, '(?is)^<a[^>]*>(.*)</a>$', 1), '<[^>]*>', '', 'g')
           AS inner_text
  FROM with_href)
SELECT fetch_id, url, CAST(link_ord AS INTEGER) AS link_ord,
       replace(replace(replace(replace(replace(href, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                       '&#39;', ''''), '&amp;', '&') AS href,
       replace(replace(replace(replace(replace(replace(inner_text, '&nbsp;', chr(160)),
                       '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')
         AS text
FROM parts
"""


def resolved_sql(href: str, url: str) -> str:
    """SQL expression of ``resolve_href``: the trimmed href made absolute, else NULL."""
    h = f"trim({href}, ' ' || chr(9) || chr(13) || chr(10))"
    return (f"CASE WHEN starts_with({h}, 'http://') OR starts_with({h}, 'https://') THEN {h} "
            f"WHEN starts_with({h}, '/') THEN nullif(regexp_extract({url}, "
            f"'^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1), '') || {h} END")


# Links of the current pages in plain SQL over the table ``crawl_pages``.
PAGE_LINKS_SQL = anchors_sql(f"SELECT fetch_id, url, html FROM ({CURRENT_PAGES_SQL}) c")

# Reference SQL of the link jobs built on PAGE_LINKS_SQL.
_TRIMMED_HREF = "trim(href, ' ' || chr(9) || chr(13) || chr(10))"

WHICH_LINK_SQL = f"""
SELECT fetch_id, link_ord FROM ({PAGE_LINKS_SQL}) l
WHERE regexp_matches(text, '^Chapter')
"""

URL_RESOLVE_SQL = f"""
SELECT fetch_id, link_ord, {_TRIMMED_HREF} AS href, {resolved_sql("href", "url")} AS target_url
FROM ({PAGE_LINKS_SQL}) l
"""

LINKS_FILTER_SQL = f"""
SELECT fetch_id, link_ord, href, kind FROM (
  SELECT fetch_id, link_ord, {_TRIMMED_HREF} AS href,
         CASE WHEN regexp_matches({_TRIMMED_HREF}, '(?i)section-([mdclxvi]+|[0-9]+)(\\.aspx)?$')
              THEN 'section'
              WHEN regexp_matches({_TRIMMED_HREF}, '(?i)chapter-[0-9]+(\\.aspx)?$')
              THEN 'chapter' END AS kind
  FROM ({PAGE_LINKS_SQL}) l) k
WHERE kind IS NOT NULL
"""

LINKS_REJECT_SQL = f"""
SELECT fetch_id, url, link_ord, href, text FROM ({PAGE_LINKS_SQL}) l
WHERE regexp_matches(href, 'chapter-[0-9]+\\.aspx$')
  AND NOT coalesce(regexp_matches(text, '^\\s*$') OR regexp_matches(text, '^[0-9]+$')
                   OR regexp_matches(text, '^tariff_chapters\\W*[0-9]+'), false)
"""

SUB_FIRST_SQL = f"""
SELECT fetch_id, link_ord, text, regexp_replace(text, 'Chapter\\W*(\\w+)', '\\1') AS number_text
FROM ({PAGE_LINKS_SQL}) l
WHERE contains(text, 'Chapter')
"""

LINK_TYPE_SQL = f"""
SELECT fetch_id, link_ord, kind, text,
       CASE WHEN coalesce(CASE WHEN kind = 'section'
                               THEN {is_roman_sql("text")}
                                    OR regexp_matches(text, '(?i)section\\W*\\w')
                               ELSE regexp_matches(text, '(?i)chapter\\W*\\w') END, false)
            THEN 'number' ELSE 'name' END AS type
FROM (SELECT f.fetch_id, f.link_ord, f.kind,
             trim(l.text, ' ' || chr(9) || chr(13) || chr(10)) AS text
      FROM ({LINKS_FILTER_SQL}) f
      JOIN ({PAGE_LINKS_SQL}) l ON l.fetch_id = f.fetch_id AND l.link_ord = f.link_ord) t
"""

# The <dl> elements whose class list holds dl-horizontal, as SQL over ``html``.
DL_HORIZONTAL_SQL = ("array_to_string(regexp_extract_all(html, "
                     "'(?is)<dl\\s[^>]*class=\"(?:[^\"]*\\s)?dl-horizontal(?:\\s[^\"]*)?\"[^>]*>"
                     ".*?</dl>'), ' ')")

_TRIMMED_TEXT = "trim(text, ' ' || chr(9) || chr(13) || chr(10))"

LINKS_DISTINCT_SQL = f"""
SELECT url, {_TRIMMED_HREF} AS href, {_TRIMMED_TEXT} AS text, count(*) AS n
FROM ({anchors_sql(f"SELECT fetch_id, url, {DL_HORIZONTAL_SQL} AS html FROM ({CURRENT_PAGES_SQL}) c")}) l
WHERE regexp_matches({_TRIMMED_HREF}, '(?i)chapter-[0-9]+$')
GROUP BY ALL
"""

_TYPED_LINKS_SQL = f"""
SELECT DISTINCT l.url, f.href, t.type, t.text
FROM ({LINK_TYPE_SQL}) t
JOIN ({LINKS_FILTER_SQL}) f ON f.fetch_id = t.fetch_id AND f.link_ord = t.link_ord
JOIN ({PAGE_LINKS_SQL}) l ON l.fetch_id = t.fetch_id AND l.link_ord = t.link_ord
"""

SPREAD_DUPLICATES_SQL = f"""
SELECT url, href, type, count(DISTINCT text) AS n_texts FROM ({_TYPED_LINKS_SQL}) t
GROUP BY url, href, type HAVING count(DISTINCT text) > 1
"""

SPREAD_LINKS_SQL = f"""
WITH t AS ({_TYPED_LINKS_SQL}), dup AS ({SPREAD_DUPLICATES_SQL})
SELECT url, href, max(CASE WHEN type = 'number' THEN text END) AS number_text,
       max(CASE WHEN type = 'name' THEN text END) AS name_text
FROM t
WHERE NOT EXISTS (SELECT 1 FROM dup WHERE dup.url = t.url AND dup.href = t.href)
GROUP BY url, href
"""
