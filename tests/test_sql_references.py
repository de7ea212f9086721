"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB.

The SQL lives beside each job in the package; here both run over the same
Parquet tables, at a small scale and over the copy with nulls, repeated rows
and repeated keys.
"""

import math

import duckdb
import pandas as pd
import pytest

from schedkit import jobs
from schedkit.operators import links as lk
from schedkit.plans import crawl as pc
from schedkit.plans import editions as pe
from schedkit.plans import extra_codes as px
from schedkit.plans import graph as pg
from schedkit.sources import pages as sp

TABLES = ["crawl_pages", "editions", "extra_codes", "events"]

CASES = {
    "current_pages": (jobs.current_pages, sp.CURRENT_PAGES_SQL),
    "pages_scan": (jobs.pages_scan, sp.PAGES_SCAN_SQL),
    "crawl_status_daily": (jobs.crawl_status_daily, pc.STATUS_DAILY_SQL),
    "late_arrivals": (jobs.late_arrivals, pc.LATE_ARRIVALS_SQL),
    "page_revisions": (jobs.page_revisions, pc.PAGE_REVISIONS_SQL),
    "edition_base_pages": (jobs.edition_base_pages, pg.BASE_PAGE_STATUS_SQL),
    "trim_ws": (jobs.trim_ws, px.TRIMMED_CHAPTER_SQL),
    "mutate_at_numbers": (jobs.mutate_at_numbers, px.NUMBER_COLUMNS_SQL),
    "drop_na_numbers": (jobs.drop_na_numbers, px.NON_NULL_NUMBERS_SQL),
    "extra_codes_load": (jobs.extra_codes_load, px.GOOD_LINES_SQL),
    "extra_codes_conflicts": (jobs.extra_codes_conflicts, px.CONFLICTS_SQL),
    "csv_roundtrip": (jobs.csv_roundtrip, jobs.EXTRA_CODES_AS_TEXT_SQL),
    "dataset_roundtrip": (jobs.dataset_roundtrip, jobs.EDITIONS_SQL),
    "carry_forward_events": (jobs.carry_forward_events, jobs.SIGNUP_CARRY_SQL),
    "links_extract": (jobs.links_extract, lk.PAGE_LINKS_SQL),
    "which_link": (jobs.which_link, lk.WHICH_LINK_SQL),
    "url_resolve": (jobs.url_resolve, lk.URL_RESOLVE_SQL),
    "links_filter": (jobs.links_filter, lk.LINKS_FILTER_SQL),
    "links_reject": (jobs.links_reject, lk.LINKS_REJECT_SQL),
    "sub_first": (jobs.sub_first, lk.SUB_FIRST_SQL),
    "link_type": (jobs.link_type, lk.LINK_TYPE_SQL),
    "hub_edition_listing": (jobs.hub_edition_listing, pg.HUB_LISTING_SQL),
    "link_follow": (jobs.link_follow, pg.LINK_FOLLOW_SQL),
    "missing_link_targets": (jobs.missing_link_targets, pg.MISSING_TARGETS_SQL),
    "links_distinct": (jobs.links_distinct, lk.LINKS_DISTINCT_SQL),
    "spread_links": (jobs.spread_links, lk.SPREAD_LINKS_SQL),
    "spread_duplicates": (jobs.spread_duplicates, lk.SPREAD_DUPLICATES_SQL),
    "sections_roman": (jobs.sections_roman, pe.SECTIONS_ROMAN_SQL),
    "sections_aspx": (jobs.sections_aspx, pe.SECTIONS_ASPX_SQL),
    "roman_numeral": (jobs.roman_numeral, pe.ROMAN_NUMERAL_SQL),
    "chapters_roman": (jobs.chapters_roman, pe.CHAPTERS_ROMAN_SQL),
    "chapters_aspx": (jobs.chapters_aspx, pe.CHAPTERS_ASPX_SQL),
    "chapter_order": (jobs.chapter_order, pe.CHAPTER_ORDER_SQL),
    "site_reachability": (jobs.site_reachability, pg.REACHABILITY_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sorted(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_job_matches_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    got = job(spark, path)
    want, columns = _duck(path, sql)
    assert got.columns == columns
    assert _sorted(got.collect()) == _sorted(want)
