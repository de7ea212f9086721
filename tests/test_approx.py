"""Approximate crawl statistics stay within their stated error of the exact answer."""

import bisect

import duckdb
import pytest

from schedkit import jobs


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW crawl_pages AS SELECT * FROM read_parquet('{folder}/crawl_pages.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_urls_monthly_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = dict(((m, (n, u)) for m, n, u in _con(path).execute(
        "SELECT CAST(date_trunc('month', fetched_at) AS DATE), count(*), count(DISTINCT url) "
        "FROM crawl_pages GROUP BY 1").fetchall()))
    got = {r["month"]: r for r in jobs.approx_distinct_urls_monthly(spark, path).collect()}
    assert set(got) == set(exact)
    for month, (n, urls) in exact.items():
        assert got[month]["n_fetches"] == n
        assert abs(got[month]["approx_urls"] - urls) <= 0.05 * urls


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_page_size_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = _con(path).execute(
        "SELECT edition_id, CASE WHEN url LIKE '%chapter-%' THEN 'chapter' "
        "WHEN url LIKE '%section-%' THEN 'section' ELSE 'other' END, length(html) "
        "FROM crawl_pages WHERE html IS NOT NULL").fetchall()
    groups = {}
    for edition, kind, size in rows:
        groups.setdefault((edition, kind), []).append(size)
    got = {(r["edition_id"], r["kind"]): r
           for r in jobs.approx_page_size_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for key, sizes in groups.items():
        sizes.sort()
        n = len(sizes)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_chars"), (0.95, "p95_chars")):
            value = got[key][col]
            # Ranks the returned value occupies in the sorted sizes (1-based).
            lo = bisect.bisect_left(sizes, value) + 1
            hi = bisect.bisect_right(sizes, value)
            target = q * n
            assert lo <= hi, (key, col)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi
