"""Crawl health: daily outcomes, late rows, page revisions, size and URL statistics.

Per-URL ordered scans (revisions, later fetches) are bucketed by the day of
``fetched_at``: the index page alone is about a tenth of all fetches, so a
window partitioned by URL alone would put that share into one task.  Within a
day the window is exact; across days a one-row-per-day summary carries the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.sources.pages import good_fetch
from schedkit.sources.tables import INDEX_URL

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / MICROS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def status_daily(crawl: DataFrame) -> DataFrame:
    """One row per day with fetches: n_fetches, n_ok, n_failed, n_urls, n_index."""
    ok = good_fetch()
    return (crawl.groupBy(utc_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count(F.when(ok, 1)).alias("n_ok"),
                 F.count(F.when(~ok, 1)).alias("n_failed"),
                 F.count_distinct("url").alias("n_urls"),
                 F.count(F.when(F.col("url") == INDEX_URL, 1)).alias("n_index"))
            .select("day", *[F.col(c).cast("bigint") for c in
                             ("n_fetches", "n_ok", "n_failed", "n_urls", "n_index")]))


def late_arrivals(crawl: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Fetches stored more than ``max_delay_hours`` after they were made.

    superseded = another fetch of the same URL has a later fetched_at and an
    earlier stored_at.  Computed as a suffix minimum of stored_at over later
    fetch times, bucketed by day so a hot URL is split.
    """
    delay = (F.unix_micros("stored_at") - F.unix_micros("fetched_at")) / 3_600_000_000.0
    per_time = (crawl.groupBy("url", "fetched_at")
                .agg(F.min("stored_at").alias("min_stored"))
                .withColumn("day", utc_date("fetched_at")))
    local_w = (Window.partitionBy("url", "day").orderBy(F.col("fetched_at").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    local = per_time.withColumn("later_local", F.min("min_stored").over(local_w))
    days = per_time.groupBy("url", "day").agg(F.min("min_stored").alias("day_min"))
    carry_w = (Window.partitionBy("url").orderBy(F.col("day").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("url", "day", F.min("day_min").over(carry_w).alias("later_in"))
    later = (local.join(carried, ["url", "day"], "left")
             .select("url", "fetched_at",
                     F.least("later_local", "later_in").alias("later_min_stored")))
    late = crawl.select("fetch_id", "url", "fetched_at", "stored_at",
                        delay.alias("delay_hours")).where(F.col("delay_hours") > max_delay_hours)
    return (late.join(later, ["url", "fetched_at"], "left")
            .select("fetch_id", "url", "fetched_at", "stored_at", "delay_hours",
                    F.coalesce(F.col("later_min_stored") < F.col("stored_at"), F.lit(False))
                    .alias("superseded")))


def page_revisions(crawl: DataFrame) -> DataFrame:
    """Good fetches that are a URL's first or whose body differs from the previous
    good fetch of that URL (by fetched_at, then fetch_id), numbered per URL.

    Bodies are compared by SHA-256 digest and length, which keeps the windows
    narrow: the bodies themselves never enter the sort.
    """
    good = (crawl.where(good_fetch())
            .select("url", "fetch_id", "fetched_at",
                    F.struct(F.sha2("html", 256).alias("h"), F.length("html").alias("n"))
                    .alias("digest"))
            .withColumn("day", utc_date("fetched_at")))
    order = [F.col("fetched_at"), F.col("fetch_id")]
    local_w = Window.partitionBy("url", "day").orderBy(*order)
    staged = good.withColumns({"prev_local": F.lag("digest").over(local_w),
                               "pos": F.row_number().over(local_w)})
    days = good.groupBy("url", "day").agg(
        F.max(F.struct("fetched_at", "fetch_id", "digest")).alias("last"))
    carry_w = (Window.partitionBy("url").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("url", "day",
                            F.last("last.digest", ignorenulls=True).over(carry_w).alias("prev_in"))
    flagged = (staged.join(carried, ["url", "day"], "left")
               .withColumn("prev", F.when(F.col("pos") == 1, F.col("prev_in"))
                           .otherwise(F.col("prev_local")))
               .withColumn("changed", F.col("prev").isNull() | (F.col("prev") != F.col("digest")))
               .where("changed").select("url", "fetch_id", "fetched_at", "day"))
    count_w = (Window.partitionBy("url", "day").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = flagged.withColumn("local_rev", F.count(F.lit(1)).over(count_w))
    per_day = flagged.groupBy("url", "day").agg(F.count(F.lit(1)).alias("n"))
    offset = per_day.select("url", "day", F.coalesce(
        F.sum("n").over(carry_w), F.lit(0)).alias("offset"))
    return (counted.join(offset, ["url", "day"], "left")
            .select("url", "fetch_id", "fetched_at",
                    (F.col("local_rev") + F.col("offset")).cast("int").alias("revision")))


def page_kind(url) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return (F.when(u.contains("chapter-"), "chapter").when(u.contains("section-"), "section")
            .otherwise("other"))


def page_size_quantiles(crawl: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of body length per (edition_id, kind).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a group of any size costs a constant amount of memory; the
    rank error is at most 1/accuracy of the group size.
    """
    sized = (crawl.where(F.col("html").isNotNull())
             .select("edition_id", page_kind("url").alias("kind"),
                     F.length("html").alias("n_chars")))
    q = F.percentile_approx("n_chars", [0.5, 0.95], accuracy)
    out = sized.groupBy("edition_id", "kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("edition_id", "kind", F.col("n").cast("bigint"),
                      F.col("q")[0].cast("int").alias("p50_chars"),
                      F.col("q")[1].cast("int").alias("p95_chars"))


def distinct_urls_monthly(crawl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fetches per month and an approximate count of distinct URLs (HyperLogLog++)."""
    return (crawl.groupBy(utc_month("fetched_at").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
                 F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_urls")))


# status_daily, late_arrivals and page_revisions in plain SQL over ``crawl_pages``.
STATUS_DAILY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS n_ok,
       count(*) FILTER (WHERE NOT (http_status = 200 AND html IS NOT NULL)) AS n_failed,
       count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE url = 'https://www.tariff.example.gov/schedules') AS n_index
FROM crawl_pages GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT a.fetch_id, a.url, a.fetched_at, a.stored_at,
       (epoch_us(a.stored_at) - epoch_us(a.fetched_at)) / 3600000000.0 AS delay_hours,
       EXISTS (SELECT 1 FROM crawl_pages b
               WHERE b.url = a.url AND b.fetched_at > a.fetched_at
                 AND b.stored_at < a.stored_at) AS superseded
FROM crawl_pages a
WHERE epoch_us(a.stored_at) - epoch_us(a.fetched_at) > 86400000000
"""

PAGE_REVISIONS_SQL = """
WITH g AS (
  SELECT url, fetch_id, fetched_at, html,
         lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS pos
  FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL),
changes AS (SELECT * FROM g WHERE pos = 1 OR html <> prev_html)
SELECT url, fetch_id, fetched_at,
       CAST(row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS INTEGER)
         AS revision
FROM changes
"""
