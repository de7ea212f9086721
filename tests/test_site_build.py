"""A whole build over a small made-up crawl store, with results worked out by hand.

The site has one roman-layout edition: a base page linking two sections, two
section pages listing three chapters inside a dl-horizontal list, and three
chapter pages.  Chapter 1 was fetched twice (the later fetch, stored late,
changed a rate); chapter 2 has a failed fetch after its good one; chapter 10
sorts after chapter 2 because chapter numbers are compared as integers.
"""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from schedkit import jobs
from schedkit.sources.tables import SCHEDULE_COLUMNS

HOST = "https://www.tariff.example.gov"
BASE = f"{HOST}/ed1/schedule"

HEADER = ("<tr><th>Reference Number</th><th>Statistical Code</th><th>Unit</th><th>Goods</th>"
          "<th>Rate</th><th>Tariff Concession Orders</th></tr>")


def row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


INDEX_HTML = f'<ul><li><a href="{BASE}">Schedule 2019</a></li></ul>'
BASE_HTML = (
    '<a href="/ed1/schedule/section-i">I</a>'
    '<a href="/ed1/schedule/section-i">Live animals; animal products</a>'
    '<a href="/ed1/schedule/section-ii ">ii</a>'
    '<a href="/ed1/schedule/section-ii">Vegetable products</a>'
    '<a href="/about">About</a>')
SECTION_1_HTML = (
    '<a href="/ed1/schedule">Back</a><dl class="dl-horizontal">'
    '<dt><a href="/ed1/schedule/chapter-1">Chapter 1</a></dt>'
    '<dd><a href="/ed1/schedule/chapter-1">Live animals</a></dd>'
    '<dt><a href="/ed1/schedule/chapter-2">Chapter 2</a></dt>'
    '<dd><a href="/ed1/schedule/chapter-2">Meat and edible offal</a></dd>'
    '<dt><a href="/ed1/schedule/chapter-1">Chapter 1</a></dt></dl>'
    '<a href="/ed1/schedule/chapter-99">Chapter 99</a>')
SECTION_2_HTML = (
    '<dl class="dl-horizontal"><dt><a href="/ed1/schedule/chapter-10">Chapter 10</a></dt>'
    '<dd><a href="/ed1/schedule/chapter-10">Cereals</a></dd></dl>')


def chapter_1(rate):
    return (
        "<table>" + HEADER
        + row("0101", "", "", "LIVE HORSES, ASSES, MULES AND HINNIES:", "", "")
        + '<tr><td>0101.2</td><td></td><td rowspan="3">No</td><td>- Horses:</td><td></td>'
          "<td></td></tr>"
        + "<tr><td>0101.21</td><td></td><td>-- Pure-bred breeding animals:</td><td></td>"
          "<td></td></tr>"
        + f"<tr><td>0101.21.10</td><td>11</td><td>--- Mares</td><td>{rate}</td><td></td></tr>"
        + "</table><h3>Bovine</h3><table>" + HEADER
        + row("0102", "", "", "LIVE BOVINE ANIMALS:", "", "")
        + row("0102.10.10", "12", "No", "--- Cattle   for   breeding", "5%", "TCO 1")
        + "</table>")


CHAPTER_2_HTML = (
    "<table>" + HEADER
    + row("0201", "", "", "MEAT OF BOVINE ANIMALS, FRESH OR CHILLED:", "", "")
    + row("0201.10.00", "20", "kg", "- Carcasses and half-carcasses", "4%", "")
    + "</table>")
CHAPTER_10_HTML = (
    "<table>"
    + row("1001", "", "", "WHEAT AND MESLIN:", "", "")
    + row("1001.1", "", "", "- Durum wheat:", "", "")
    + row("1001.11.00", "30", "t", "-- Seed", "Free", "")
    + "<tr></tr></table>")


def ts(day, hour=0):
    return datetime(2019, 1, day, hour, tzinfo=timezone.utc)


CRAWL = [
    # fetch_id, url, edition_id, fetched_at, stored_at, status, html
    (1, f"{HOST}/schedules", None, ts(2), ts(2), 200, INDEX_HTML),
    (2, BASE, 1, ts(2, 1), ts(2, 1), 200, BASE_HTML),
    (3, f"{BASE}/section-i", 1, ts(2, 2), ts(2, 2), 200, SECTION_1_HTML),
    (4, f"{BASE}/section-ii", 1, ts(2, 3), ts(2, 3), 200, SECTION_2_HTML),
    (5, f"{BASE}/chapter-1", 1, ts(3), ts(3), 200, chapter_1("5%")),
    (6, f"{BASE}/chapter-1", 1, ts(5), datetime(2019, 3, 1, tzinfo=timezone.utc), 200,
     chapter_1("Free")),
    (7, f"{BASE}/chapter-2", 1, ts(3, 1), ts(3, 1), 200, CHAPTER_2_HTML),
    (8, f"{BASE}/chapter-2", 1, ts(6), ts(6), 500, None),
    (9, f"{BASE}/chapter-10", 1, ts(3, 2), ts(3, 2), 200, CHAPTER_10_HTML),
]

EXTRA_GOOD = [" 1 ", "Live animals", "1", "Live animals", "0101", "Horses", "01012", "Horses",
              "010129", "Other", "01012990", "15", "No", "Horses; Other", "Free", "NA"]
# The same line with a Roman section number, which the loader rejects.
EXTRA_BAD = ["I"] + EXTRA_GOOD[1:]
EXTRA = [("extra-1.csv", 1, EXTRA_GOOD), ("extra-1.csv", 1, EXTRA_GOOD),
         ("extra-1.csv", 2, EXTRA_BAD)]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    folder = tmp_path_factory.mktemp("site")
    utc = pa.timestamp("us", tz="UTC")
    crawl = pa.table({
        "fetch_id": pa.array([r[0] for r in CRAWL], pa.int64()),
        "url": [r[1] for r in CRAWL],
        "edition_id": pa.array([r[2] for r in CRAWL], pa.int64()),
        "fetched_at": pa.array([r[3] for r in CRAWL], utc),
        "stored_at": pa.array([r[4] for r in CRAWL], utc),
        "http_status": pa.array([r[5] for r in CRAWL], pa.int32()),
        "content_type": ["text/html"] * len(CRAWL),
        "html": pa.array([r[6] for r in CRAWL], pa.string()),
    })
    editions = pa.table({
        "edition_id": pa.array([1], pa.int64()), "schedule_year": pa.array([2019], pa.int32()),
        "layout": ["roman"], "base_url": [BASE],
        "published_at": pa.array([datetime(2019, 1, 1, tzinfo=timezone.utc)], utc),
        "title": ["Made-up schedule"], "extra_codes_file": ["extra-1.csv"],
    })
    extra = {"source_file": [e[0] for e in EXTRA],
             "line_no": pa.array([e[1] for e in EXTRA], pa.int32())}
    for i, name in enumerate(SCHEDULE_COLUMNS):
        extra[name] = [e[2][i] for e in EXTRA]
    pq.write_table(crawl, folder / "crawl_pages.parquet")
    pq.write_table(editions, folder / "editions.parquet")
    pq.write_table(pa.table(extra), folder / "extra_codes.parquet")
    return str(folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sections_and_chapters(spark, site):
    assert _rows(jobs.sections_roman(spark, site), "section_href", "section_number",
                 "section_name") == [
        ("/ed1/schedule/section-i", 1, "Live animals; animal products"),
        ("/ed1/schedule/section-ii", 2, "Vegetable products")]
    assert _rows(jobs.chapters_roman(spark, site), "section_href", "chapter_href",
                 "chapter_number", "chapter_name") == [
        ("/ed1/schedule/section-i", "/ed1/schedule/chapter-1", 1, "Live animals"),
        ("/ed1/schedule/section-i", "/ed1/schedule/chapter-2", 2, "Meat and edible offal"),
        ("/ed1/schedule/section-ii", "/ed1/schedule/chapter-10", 10, "Cereals")]
    assert _rows(jobs.chapter_order(spark, site), "chapter_href", "chapter_ord") == [
        ("/ed1/schedule/chapter-1", 1), ("/ed1/schedule/chapter-10", 3),
        ("/ed1/schedule/chapter-2", 2)]


def test_lines_keep_table_rows_and_expand_the_unit_span(spark, site):
    lines = jobs.lines_roman(spark, site)
    got = _rows(lines.where("chapter_href = '/ed1/schedule/chapter-1'"), "table_ord", "row_ord",
                "reference_number", "unit", "rate", "tariff_concession_orders")
    assert got == [(1, 2, "0101", "", "", ""), (1, 3, "0101.2", "No", "", ""),
                   (1, 4, "0101.21", "No", "", ""), (1, 5, "0101.21.10", "No", "Free", ""),
                   (2, 2, "0102", "", "", ""), (2, 3, "0102.10.10", "No", "5%", "TCO 1")]
    ch10 = _rows(lines.where("chapter_href = '/ed1/schedule/chapter-10'"), "row_ord",
                 "reference_number", "goods")
    assert ch10 == [(1, "1001", "WHEAT AND MESLIN:"), (2, "1001.1", "- Durum wheat:"),
                    (3, "1001.11.00", "-- Seed"), (4, None, None)]


HORSES = "Live horses, asses, mules and hinnies"
BREEDING = "Pure-bred breeding animals"
MEAT = "Meat of bovine animals, fresh or chilled"
CARCASSES = "Carcasses and half-carcasses"


def test_hierarchy_names_carry_across_chapters(spark, site):
    got = _rows(jobs.hierarchy_names(spark, site), "chapter_href", "table_ord", "row_ord",
                "code8", "heading_name", "sub5_name", "sub6_name")
    c1, c2, c10 = (f"/ed1/schedule/chapter-{n}" for n in (1, 2, 10))
    assert got == sorted([
        (c1, 1, 2, "01010000", HORSES, None, None),
        (c1, 1, 3, "01012000", HORSES, "Horses", None),
        (c1, 1, 4, "01012100", HORSES, "Horses", BREEDING),
        (c1, 1, 5, "01012110", HORSES, "Horses", BREEDING),
        (c1, 2, 2, "01020000", "Live bovine animals", "Horses", BREEDING),
        (c1, 2, 3, "01021010", "Live bovine animals", "Horses", BREEDING),
        (c2, 1, 2, "02010000", MEAT, "Horses", BREEDING),
        (c2, 1, 3, "02011000", MEAT, CARCASSES, BREEDING),
        (c10, 1, 1, "10010000", "Wheat and meslin", CARCASSES, BREEDING),
        (c10, 1, 2, "10011000", "Wheat and meslin", "Durum wheat", BREEDING),
        (c10, 1, 3, "10011100", "Wheat and meslin", "Durum wheat", "Seed"),
        (c10, 1, 4, None, "Wheat and meslin", "Durum wheat", "Seed"),
    ], key=str)


def test_hierarchy_names_reset_within_parent(spark, site):
    got = {r["code8"]: (r["heading_name"], r["sub5_name"], r["sub6_name"])
           for r in jobs.hierarchy_names_reset(spark, site).collect() if r["code8"]}
    assert got["01021010"] == ("Live bovine animals", None, None)
    assert got["02011000"] == (MEAT, CARCASSES, None)
    assert got["01012110"] == (HORSES, "Horses", BREEDING)


def test_leaf_codes_and_commodity_path(spark, site):
    got = _rows(jobs.leaf_codes(spark, site), "reference_number", "statistical_code", "unit",
                "rate", "heading_name", "sub5_name", "sub6_name")
    assert got == [
        (1012110, "11", "No", "Free", HORSES, "Horses", BREEDING),
        (1021010, "12", "No", "5%", "Live bovine animals", "Horses", BREEDING),
        (2011000, "20", "kg", "4%", MEAT, CARCASSES, BREEDING),
        (10011100, "30", "t", "Free", "Wheat and meslin", "Durum wheat", "Seed"),
    ]
    paths = {(r["chapter_href"], r["table_ord"], r["row_ord"]): r["commodity_name"]
             for r in jobs.commodity_name(spark, site).collect()}
    assert paths[("/ed1/schedule/chapter-1", 1, 2)] == HORSES
    assert paths[("/ed1/schedule/chapter-1", 1, 5)] == f"{HORSES}; Horses; {BREEDING}"
    assert paths[("/ed1/schedule/chapter-10", 1, 4)] == f"Wheat and meslin; Durum wheat; Seed"


def test_dim_join_attaches_every_line(spark, site):
    joined = jobs.dim_join(spark, site)
    assert joined.count() == jobs.lines_roman(spark, site).count() == 12
    got = _rows(joined.where("reference_number = '1001'"), "chapter_number", "chapter_name",
                "section_number", "section_name")
    assert got == [(10, "Cereals", 2, "Vegetable products")]


def test_finished_schedule_with_extra_lines(spark, site):
    built = jobs.build_schedule_roman(spark, site)
    rows = built.collect()
    assert len(rows) == 5
    codes = sorted(r["reference_number"] for r in rows)
    assert codes == [1012110, 1012990, 1021010, 2011000, 10011100]
    extra = [r for r in rows if r["reference_number"] == 1012990][0]
    assert extra["section_number"] == 1 and extra["tariff_concession_orders"] is None
    mares = [r for r in rows if r["reference_number"] == 1012110][0]
    assert (mares["section_number"], mares["chapter_number"], mares["heading_number"],
            mares["subheading_number_5digit"], mares["subheading_number_6digit"]) == (
        1, 1, 101, 1012, 10121)
    assert mares["commodity_name"] == f"{HORSES}; Horses; {BREEDING}"


def test_extra_code_load_quarantines_the_roman_number(spark, site):
    good = jobs.extra_codes_load(spark, site).collect()
    assert [(r["line_no"], r["section_number"], r["reference_number"]) for r in good] == [
        (1, 1, 1012990)]
    bad = jobs.extra_codes_quarantine(spark, site).collect()
    assert [r["line_no"] for r in bad] == [2]


def test_current_pages_and_links(spark, site):
    current = {r["url"]: (r["fetch_id"], r["n_good"], r["n_failed"])
               for r in jobs.current_pages(spark, site).collect()}
    assert current[f"{BASE}/chapter-1"] == (6, 2, 0)
    assert current[f"{BASE}/chapter-2"] == (7, 1, 1)
    missing = _rows(jobs.missing_link_targets(spark, site), "from_url", "target_url", "n_failed")
    assert missing == [(f"{BASE}/section-i", f"{BASE}/chapter-99", 0)]
    reach = {r["url"]: r["depth"] for r in jobs.site_reachability(spark, site).collect()}
    assert reach[BASE] == 0 and reach[f"{BASE}/section-ii"] == 1
    assert reach[f"{BASE}/chapter-10"] == 2
    listing = _rows(jobs.hub_edition_listing(spark, site), "fetch_id", "href", "edition_id")
    assert listing == [(1, BASE, 1)]


def test_finished_schedule_can_keep_goods(spark, site):
    from schedkit.plans import build as pb
    from schedkit.plans import editions as pe
    from schedkit.sources import read_crawl_pages, read_editions
    built = pb.layout_schedule(pe.ROMAN, read_editions(spark, site),
                               read_crawl_pages(spark, site), keep_goods=True)
    assert built.columns[-1] == "goods"
    goods = {r["reference_number"]: r["goods"] for r in built.collect()}
    assert goods[1012110] == "Mares" and goods[1021010] == "Cattle for breeding"


def test_store_refresh_replaces_changed_editions_only(spark, site, store):
    from pyspark.sql import functions as F

    from schedkit.plans import build as pb
    from schedkit.sources import read_crawl_pages, read_editions, read_extra_codes
    editions, extra = read_editions(spark, site), read_extra_codes(spark, site)
    crawl = read_crawl_pages(spark, site)
    target = pb.ScheduleStore(f"{store}/schedule-store")
    # The store as an earlier run saw the crawl: before the newer chapter 1 fetch.
    earlier = crawl.where(F.col("fetch_id") != 6)
    first = pb.write_editions(spark, editions, earlier, extra, target)
    rates = {r["reference_number"]: r["rate"] for r in pb.read_store(spark, target).collect()}
    assert rates[1012110] == "5%"

    report = pb.refresh_changed_editions(spark, editions, crawl, extra, target).collect()
    assert [(r["edition_id"], r["reason"]) for r in report] == [(1, "changed")]
    stored = pb.read_store(spark, target)
    assert stored.count() == 5
    assert {r["build_version"] for r in stored.collect()} == {report[0]["build_version"]}
    assert {r["reference_number"]: r["rate"] for r in stored.collect()}[1012110] == "Free"
    # The earlier version is still on disk, only no longer current.
    all_versions = spark.read.parquet(target.data).select("build_version").distinct()
    assert {r[0] for r in all_versions.collect()} == {first, report[0]["build_version"]}

    assert pb.refresh_changed_editions(spark, editions, crawl, extra, target).count() == 0
    assert pb.read_store(spark, target).count() == 5


def test_leaf_filter_stays_above_the_carry(spark, site):
    plan = jobs.leaf_codes(spark, site)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    leaf_filter = next(i for i, line in enumerate(lines)
                       if line.lstrip(" :+-").startswith("Filter") and "length(" in line)
    first_window = next(i for i, line in enumerate(lines) if "Window [" in line)
    # The tree prints parents first: the filter is applied to the carried rows.
    assert leaf_filter < first_window
