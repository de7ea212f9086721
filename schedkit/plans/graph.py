"""Links between stored pages: following them, finding missing targets, reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedkit.functions.text import trim_ws
from schedkit.operators import links as lk
from schedkit.session import materialize
from schedkit.sources.pages import CURRENT_PAGES_SQL, current_fetches, current_pages, good_fetch
from schedkit.sources.tables import INDEX_URL

NAV_HREF = r"section-|chapter-"


def site_links(current: DataFrame) -> DataFrame:
    """Section and chapter links of the current pages of editions, resolved.

    Columns: from_url, target_url (NULL hrefs that do not resolve are dropped).
    """
    pages = current.where(F.col("edition_id").isNotNull())
    links = lk.extract_links(pages, keep=["url"])
    links = links.where(F.col("href").rlike(NAV_HREF))
    return (links.select(F.col("url").alias("from_url"),
                         lk.resolve_href("href", "url").alias("target_url"))
            .where(F.col("target_url").isNotNull()))


def link_follow(crawl: DataFrame) -> DataFrame:
    """Each distinct (from_url, target_url) whose target has a current page,
    with the target's current fetch_id."""
    current = current_pages(crawl)
    targets = current_fetches(crawl).select(F.col("url").alias("target_url"),
                             F.col("fetch_id").alias("target_fetch_id"))
    return site_links(current).distinct().join(targets, "target_url", "inner").select(
        "from_url", "target_url", "target_fetch_id")


def missing_link_targets(crawl: DataFrame, current: DataFrame) -> DataFrame:
    """Links whose target URL has no good fetch, with the number of stored rows of it."""
    links = site_links(current).distinct()
    good_urls = crawl.where(good_fetch()).select(F.col("url").alias("target_url")).distinct()
    missing = links.join(good_urls, "target_url", "left_anti")
    counts = crawl.groupBy(F.col("url").alias("target_url")).agg(
        F.count(F.lit(1)).alias("n_failed"))
    return (missing.join(counts, "target_url", "left")
            .select("from_url", "target_url",
                    F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))


def edition_base_pages(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Per edition: fetches of its exact base URL, good ones, last good time, base_ok."""
    ok = good_fetch()
    bases = editions.select(F.col("base_url").alias("url")).distinct()
    per_url = crawl.join(bases, "url", "left_semi").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(ok, 1)).alias("n_good"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_good_at"))
    joined = editions.select("edition_id", "base_url").join(
        per_url, editions["base_url"] == per_url["url"], "left")
    n_good = F.coalesce("n_good", F.lit(0)).cast("bigint")
    return joined.select("edition_id", "base_url",
                         F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
                         n_good.alias("n_good"), "last_good_at", (n_good > 0).alias("base_ok"))


def hub_edition_listing(crawl: DataFrame, editions: DataFrame, index_url: str = INDEX_URL
                        ) -> DataFrame:
    """For every good fetch of the index page, the editions it listed then.

    One row per (fetch_id, trimmed href); edition_id is the edition whose
    base_url equals the href exactly, NULL if none.
    """
    hub = crawl.where((F.col("url") == index_url) & good_fetch())
    links = lk.extract_links(hub, keep=["fetch_id", "fetched_at"])
    listed = links.select("fetch_id", "fetched_at", trim_ws("href").alias("href")).distinct()
    eds = editions.select(F.col("base_url").alias("href"), "edition_id")
    return listed.join(eds, "href", "left").select("fetch_id", "fetched_at", "href", "edition_id")


def reachable_pages(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Pages reachable from each edition's base page through stored pages, with depth.

    Breadth-first: each round joins the newest frontier with the link edges
    and keeps URLs not seen before for that edition.  The edges and each
    round's new URLs are written once to the session's shared folder, so each
    round reads written data instead of re-parsing pages, and the visited set
    is a union of those small written rounds, so the lineage stays short.
    The loop ends when a round finds nothing new.
    """
    links = lk.extract_links(current_pages(crawl), keep=["url"])
    stored = materialize(current_fetches(crawl).select("url"), "stored-urls")
    targets = stored.select(F.col("url").alias("to_url"))
    edges = (links.select(F.col("url").alias("from_url"),
                          lk.resolve_href("href", "url").alias("to_url"))
             .where(F.col("to_url").isNotNull()).distinct()
             .join(targets, "to_url", "inner"))
    edges = materialize(edges, "reach-edges")
    start = (editions.select("edition_id", "base_url")
             .join(stored.select(F.col("url").alias("base_url")), "base_url", "inner")
             .select("edition_id", F.col("base_url").alias("url"), F.lit(0).alias("depth")))
    visited = materialize(start, "reach-0")
    frontier = visited
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(edges, frontier["url"] == edges["from_url"], "inner")
                .select("edition_id", F.col("to_url").alias("url")).distinct())
        new = step.join(visited.select("edition_id", "url"), ["edition_id", "url"], "left_anti")
        new = materialize(new.withColumn("depth", F.lit(depth)), f"reach-{depth}")
        if new.isEmpty():
            break
        visited = visited.unionByName(new)
        frontier = new
    return visited.select("edition_id", "url", F.col("depth").cast("int"))


# The same result in plain SQL over the tables ``editions`` and ``crawl_pages``.
BASE_PAGE_STATUS_SQL = """
SELECT e.edition_id, e.base_url,
       count(c.url) AS n_fetches,
       count(*) FILTER (WHERE c.http_status = 200 AND c.html IS NOT NULL) AS n_good,
       max(c.fetched_at) FILTER (WHERE c.http_status = 200 AND c.html IS NOT NULL)
         AS last_good_at,
       count(*) FILTER (WHERE c.http_status = 200 AND c.html IS NOT NULL) > 0 AS base_ok
FROM editions e LEFT JOIN crawl_pages c ON c.url = e.base_url
GROUP BY e.edition_id, e.base_url
"""

# Reference SQL of the link graph jobs over the tables ``crawl_pages`` and
# ``editions``, built on the anchor extraction in plain SQL.
HUB_LISTING_SQL = f"""
WITH links AS ({lk.anchors_sql(
    "SELECT fetch_id, url, html FROM crawl_pages "
    f"WHERE url = '{INDEX_URL}' AND http_status = 200 AND html IS NOT NULL")}),
listed AS (
  SELECT DISTINCT fetch_id, trim(href, ' ' || chr(9) || chr(13) || chr(10)) AS href FROM links)
SELECT l.fetch_id, c.fetched_at, l.href, e.edition_id
FROM listed l JOIN crawl_pages c ON c.fetch_id = l.fetch_id
LEFT JOIN editions e ON e.base_url = l.href
"""

_SITE_LINKS_SQL = f"""
SELECT DISTINCT url AS from_url, {lk.resolved_sql("href", "url")} AS target_url
FROM ({lk.anchors_sql(
    "SELECT fetch_id, url, html FROM (" + CURRENT_PAGES_SQL + ") c WHERE edition_id IS NOT NULL")}) l
WHERE regexp_matches(href, 'section-|chapter-')
"""

LINK_FOLLOW_SQL = f"""
WITH cur AS ({CURRENT_PAGES_SQL}), nav AS ({_SITE_LINKS_SQL})
SELECT n.from_url, n.target_url, c.fetch_id AS target_fetch_id
FROM nav n JOIN cur c ON c.url = n.target_url
"""

MISSING_TARGETS_SQL = f"""
WITH nav AS ({_SITE_LINKS_SQL})
SELECT n.from_url, n.target_url,
       (SELECT count(*) FROM crawl_pages c WHERE c.url = n.target_url) AS n_failed
FROM nav n
WHERE n.target_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crawl_pages g WHERE g.url = n.target_url
                  AND g.http_status = 200 AND g.html IS NOT NULL)
"""

# Pages reachable from each edition's base page, as a recursive walk in plain
# SQL; the fewest links to a page is its depth.
REACHABILITY_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_PAGES_SQL}),
links AS ({lk.anchors_sql("SELECT fetch_id, url, html FROM cur")}),
edges AS (
  SELECT DISTINCT l.url AS from_url, c.url AS to_url
  FROM links l JOIN cur c ON c.url = {lk.resolved_sql("l.href", "l.url")}),
walk(edition_id, url, depth) AS (
  SELECT e.edition_id, e.base_url, 0 FROM editions e JOIN cur c ON c.url = e.base_url
  UNION
  SELECT w.edition_id, g.to_url, w.depth + 1
  FROM walk w JOIN edges g ON g.from_url = w.url
  WHERE w.depth < 64)
SELECT edition_id, url, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY edition_id, url
"""
