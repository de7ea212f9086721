"""An aspx-layout edition built from a small made-up site, with results worked out by hand."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from schedkit import jobs
from schedkit.plans import build as pb
from schedkit.sources import read_crawl_pages, read_editions, read_extra_codes
from schedkit.sources.tables import SCHEDULE_COLUMNS

HOST = "https://www.tariff.example.gov"
BASE = f"{HOST}/ed2/Pages/default.aspx"
CHAPTER = "/ed2/Pages/chapter-{}.aspx"
HEAD = "<tr>" + "".join(f"<th>{n}</th>" for n in ("Reference", "Stat", "Unit", "Goods", "Rate")) + "</tr>"


def row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def links(*pairs):
    return "".join(f'<a href="{href}">{text}</a>' for href, text in pairs)


PAGES = {
    BASE: links(("/ed2/Pages/section-1.aspx", "Section I"), ("/ed2/Pages/section-1.aspx", "Plants"),
                ("/ed2/Pages/section-2.aspx", "Section II"), ("/ed2/Pages/section-2.aspx", "Metals")),
    # Blank, numeric and left-over texts stand beside the names.
    f"{HOST}/ed2/Pages/section-1.aspx": links(
        (CHAPTER.format(7), "Chapter Élevage"), (CHAPTER.format(7), "Vegetables"), (CHAPTER.format(7), " "),
        (CHAPTER.format(7), "7"), (CHAPTER.format(7), "tariff_chapters 7"), (CHAPTER.format(9), "Chapter 9")),
    f"{HOST}/ed2/Pages/section-2.aspx": links(
        (CHAPTER.format(72), "Chapter 72"), (CHAPTER.format(72), "Iron"), (CHAPTER.format(7), "Vegetables"),
        (CHAPTER.format(7), "Chapter Élevage")),
    HOST + CHAPTER.format(7): "<table>" + HEAD + row("0701", "", "", "POTATOES:", "")
    + row("0701.10.00", "01", "t", "- Seed", "5%") + row("0701.90.00*", "02", "t", "- Other", "4%") + "</table>",
    HOST + CHAPTER.format(72): "<table>" + row("7201", "", "", "PIG IRON", "") + row("7201.10.10", "03", "kg", "-- In pigs", "Free")
    + "</table><table>" + row(*"abcdefgh") + "</table>",
}
START = datetime(2017, 1, 2, tzinfo=timezone.utc)


def crawl_rows(pages, first_id=1, day=0):
    return [(first_id + i, url, 2, START + timedelta(days=day, minutes=i), START + timedelta(days=day, minutes=i), 200,
             "text/html", html) for i, (url, html) in enumerate(pages.items())]


CRAWL = ("fetch_id long, url string, edition_id long, fetched_at timestamp, stored_at timestamp,"
         " http_status int, content_type string, html string")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("aspx-site"))
    spark.createDataFrame(crawl_rows(PAGES), CRAWL).write.parquet(f"{folder}/crawl_pages.parquet")
    spark.createDataFrame([(2, 2017, "aspx", BASE, START - timedelta(days=1), "Made-up schedule", None)],
                          "edition_id long, schedule_year int, layout string, base_url string,"
                          " published_at timestamp, title string, extra_codes_file string"
                          ).write.parquet(f"{folder}/editions.parquet")
    columns = ", ".join(f"{c} string" for c in SCHEDULE_COLUMNS)
    spark.createDataFrame([], f"source_file string, line_no int, {columns}").write.parquet(f"{folder}/extra_codes.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_sections_and_chapters(spark, site):
    assert rows(jobs.sections_aspx(spark, site), "section_number", "section_name") == [("I", "Plants"), ("II", "Metals")]
    # A chapter without a name is left out; one that two sections list stands once.
    assert rows(jobs.chapters_aspx(spark, site), "chapter_href", "chapter_number", "chapter_name") == [
        (CHAPTER.format(7), "Élevage", "Vegetables"), (CHAPTER.format(72), "72", "Iron")]


def test_lines_and_wide_tables(spark, site):
    assert rows(jobs.lines_aspx(spark, site), "chapter_href", "row_ord", "reference_number", "goods", "x_1") == [
        (CHAPTER.format(7), 2, "0701", "POTATOES:", None), (CHAPTER.format(7), 3, "0701.10.00", "- Seed", None),
        (CHAPTER.format(7), 4, "0701.90.00*", "- Other", None),
        (CHAPTER.format(72), 1, "7201", "PIG IRON", None), (CHAPTER.format(72), 2, "7201.10.10", "-- In pigs", None)]
    assert rows(jobs.lines_aspx_wide_tables(spark, site), "table_ord", "width") == [(2, 8)]
    assert jobs.union_ragged(spark, site).count() == 5


def test_finished_schedule_drops_codes_with_more_than_dots(spark, site):
    schedule = jobs.build_schedule_aspx(spark, site)
    assert rows(schedule, "reference_number", "section_number", "chapter_number", "heading_number", "commodity_name",
                "rate") == [("07011000", "I", "Élevage", "0701", "Potatoes; Seed", "5%"),
                            ("72011010", "II", "72", "7201", "Pig iron", "Free")]
    assert rows(jobs.intermediate_dumps(spark, site).where("stage LIKE 'aspx%'"), "stage", "n_rows") == [
        ("aspx/chapters", 2), ("aspx/lines", 5), ("aspx/schedule", 2), ("aspx/sections", 2)]


def test_refetching_the_same_content_rebuilds_nothing(spark, site, store):
    editions, extra, crawl = (read(spark, site) for read in (read_editions, read_extra_codes, read_crawl_pages))
    target = pb.ScheduleStore(f"{store}/schedules")
    first = pb.write_editions(spark, editions, crawl, extra, target)
    again = crawl.unionByName(spark.createDataFrame(crawl_rows(PAGES, 100, 5), CRAWL))
    report = pb.refresh_changed_editions(spark, editions, again, extra, target)
    assert report.count() == 0
    versions = spark.read.parquet(target.manifest).select("build_version").distinct().collect()
    assert [r.build_version for r in versions] == [first]
    stored = pb.read_store(spark, target)
    assert rows(pb.refresh_report(editions, report, stored), "edition_id", "changed", "n_rows") == [(2, False, 2)]
    # A changed rate is found, in the store and in the history.
    changed = {HOST + CHAPTER.format(72): PAGES[HOST + CHAPTER.format(72)].replace("Free", "9%")}
    newer = again.unionByName(spark.createDataFrame(crawl_rows(changed, 200, 9), CRAWL))
    report = pb.refresh_changed_editions(spark, editions, newer, extra, target)
    assert rows(pb.refresh_report(editions, report, pb.read_store(spark, target)), "changed", "n_rows") == [(True, 2)]
    history = pb.rate_change_history(editions, newer).where("reference_number = 72011010")
    assert rows(history, "revision", "prev_rate", "rate") == [(1, None, "Free"), (2, "Free", "9%")]
    # Looking up a code reads the stored rows only.
    codes = spark.createDataFrame([("7201.10.10",), ("1",)], "reference_number string")
    found = jobs.schedule_code_search(spark, site, codes, store_root=target.root)
    assert rows(found.where("edition_id IS NOT NULL"), "asked", "rate") == [("7201.10.10", "9%")]
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_long_chains_of_links_are_followed_to_their_end(spark, site, store):
    pages = {BASE: '<a href="/p1">next</a>'} | {f"{HOST}/p{i}": f'<a href="/p{i + 1}">next</a>' for i in range(1, 70)}
    spark.createDataFrame(crawl_rows(pages), CRAWL).write.parquet(f"{store}/crawl_pages.parquet")
    read_editions(spark, site).write.parquet(f"{store}/editions.parquet")
    reached = jobs.site_reachability(spark, store)
    assert reached.agg(F.max("depth"), F.count("*")).first()[:] == (69, 70)
