"""The page versions the build jobs read.

A URL is fetched many times; the current page is its latest good fetch.  The winning
fetch of every URL is found by an aggregation over narrow columns: partial
aggregation keeps one candidate per URL per map task before the shuffle, so a URL
that is fetched very often (the schedule index page is about a tenth of all rows)
never lands in a single task as a hot group.  Only then are the winners joined with their bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def good_fetch(df: DataFrame | None = None) -> Column:
    """A fetch is good when it returned 200 and has a body."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def current_fetches(crawl: DataFrame) -> DataFrame:
    """Which fetch of every URL is current (ties to the larger fetch_id), without its body.

    Columns: url, fetch_id, edition_id, fetched_at, n_good, n_failed.
    URLs compare as exact strings; URLs without a good fetch give no row.
    """
    good = good_fetch()
    agg = (crawl.groupBy("url")
           .agg(F.max(F.when(good, F.struct("fetched_at", "fetch_id", "edition_id"))).alias("cur"),
                F.count(F.when(good, 1)).alias("n_good"),
                F.count(F.when(~good, 1)).alias("n_failed")))
    return (agg.where(F.col("cur").isNotNull())
            .select("url", F.col("cur.fetch_id").alias("fetch_id"),
                    F.col("cur.edition_id").alias("edition_id"),
                    F.col("cur.fetched_at").alias("fetched_at"),
                    F.col("n_good").cast("bigint"), F.col("n_failed").cast("bigint")))


def current_pages(crawl: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The current fetch of every URL with its body.

    Columns: url, fetch_id, edition_id, fetched_at, html, n_good, n_failed.  With
    ``urls`` (one column ``url``) all other pages are left out before anything is
    aggregated or joined.

    Bodies are dealt out by fetch_id, which the join of two large sides needs anyway.  Asked for by name,
    the dealing also holds when the winners turn out small enough to broadcast; otherwise all pages would
    stay in the few partitions of the scan, and steps that parse them would have as few tasks.
    """
    if urls is not None:
        crawl = crawl.join(urls.select("url"), "url", "left_semi")
    bodies = crawl.where(good_fetch()).select("fetch_id", "html").repartition("fetch_id")
    return current_fetches(crawl).join(bodies, "fetch_id").select(
        "url", "fetch_id", "edition_id", "fetched_at", "html", "n_good", "n_failed")


def pages_scan(crawl: DataFrame) -> DataFrame:
    """Every fetch with the size of its body in characters (NULL when there is none)."""
    return crawl.select("fetch_id", "url", "http_status",
                        F.length("html").cast("int").alias("n_chars"))


# current_pages and pages_scan in plain SQL over the table ``crawl_pages``.
CURRENT_PAGES_SQL = """
WITH g AS (SELECT *, http_status = 200 AND html IS NOT NULL AS good FROM crawl_pages),
ranked AS (
  SELECT url, fetch_id, edition_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM g WHERE good),
counts AS (
  SELECT url, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_failed
  FROM g GROUP BY url)
SELECT r.url, r.fetch_id, r.edition_id, r.fetched_at, r.html, c.n_good, c.n_failed
FROM ranked r JOIN counts c ON c.url = r.url
WHERE r.rn = 1
"""

PAGES_SCAN_SQL = """
SELECT fetch_id, url, http_status, CAST(length(html) AS INTEGER) AS n_chars FROM crawl_pages
"""
