"""Finished schedules: build per layout, append extra-code lines, write and refresh
the versioned schedule dataset, and the reports read from it.

The stored dataset is Parquet partitioned by ``build_version`` and
``edition_id``, and it only ever grows: every build writes its editions
under a new version folder and never rewrites or deletes files.  A small
manifest records, per edition, the version that is current and a
fingerprint of the current pages it was built from; each build writes a new
manifest version, and readers take the latest one.  Rebuilding an edition
therefore replaces it for readers without touching other editions, earlier
versions stay readable, and a refresh rebuilds exactly the editions whose
fingerprint changed.  One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from schedkit.functions.codes import clean_code, digits_int, pad_code
from schedkit.functions.text import collapse_ws
from schedkit.operators import tables as tb
from schedkit.plans import editions as pe
from schedkit.plans import extra_codes as px
from schedkit.plans import schedule as ps
from schedkit.plans.crawl import page_revisions
from schedkit.session import materialize
from schedkit.sources.pages import current_pages
from schedkit.sources.tables import SCHEDULE_COLUMNS

DOC_ORDER = ps.DOC_ORDER
TYPED_COLUMNS = ["edition_id", "line_source", *DOC_ORDER, *SCHEDULE_COLUMNS]


def layout_schedule(spec: pe.LayoutSpec, editions: DataFrame, crawl: DataFrame,
                    reset: bool = False, blank_code: str = "pad", keep_goods: bool = False
                    ) -> DataFrame:
    """Finished schedule of every edition of one layout, built from its pages only.

    ``reset`` carries level names only within their parent code;
    ``blank_code`` and ``keep_goods`` are passed to the hierarchy and the
    finished table (see ``with_codes`` and ``finished_schedule``).
    """
    build = pe.walk_editions(spec, editions, crawl)
    carry = ps.hierarchy_names_reset if reset else ps.hierarchy_names
    hier = carry(pe.written_lines(build), build.chapters, blank_code, spec.clean_code)
    return ps.finished_schedule(spec, build, hier, keep_goods)


def extra_lines(editions: DataFrame, extra: DataFrame) -> DataFrame:
    """Good typed extra-code lines of each edition that names their file."""
    good, _ = px.load(extra)
    return px.for_editions(good, editions).select(
        "edition_id", F.lit("extra_codes").alias("line_source"),
        F.col("line_no").alias("row_ord"), *SCHEDULE_COLUMNS)


def append_extra(schedule: DataFrame, extra_typed: DataFrame) -> DataFrame:
    """Schedule rows followed by extra-code rows, columns matched by name.

    Extra-code rows carry no chapter or table position (NULL) and their file
    line number as ``row_ord``.
    """
    pages = schedule.withColumn("line_source", F.lit("pages"))
    return pages.unionByName(extra_typed, allowMissingColumns=True).select(*TYPED_COLUMNS)


def typed_schedule(editions: DataFrame, crawl: DataFrame, extra: DataFrame) -> DataFrame:
    """Every edition of the registry (both layouts) in the roman types, with extra lines."""
    parts = [ps.unified_schedule(spec, layout_schedule(spec, editions, crawl))
             for spec in (pe.ROMAN, pe.ASPX)]
    return append_extra(parts[0].unionByName(parts[1]), extra_lines(editions, extra))


# ---- the stored dataset -------------------------------------------------------

def edition_fingerprints(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """edition_id, n_pages, fingerprint of the pages each edition's schedule is read from.

    These are the current base, section and chapter pages.  The fingerprint is an
    order-independent sum of 64-bit hashes of their (url, html), so it changes when a page's
    content does, or when a page appears or disappears, but not when the same
    content is fetched again.  Editions with no stored page get n_pages 0.
    """
    urls = editions.select("edition_id", F.col("base_url").alias("url"))
    for spec in (pe.ROMAN, pe.ASPX):
        secs, chaps = pe.dimensions(spec, editions, crawl)
        urls = (urls.unionByName(secs.select("edition_id", F.col("section_url").alias("url")))
                .unionByName(chaps.select("edition_id", F.col("chapter_url").alias("url"))))
    urls = urls.distinct()
    pages = current_pages(crawl, urls).select(
        "url", F.xxhash64("url", "html").cast("decimal(38,0)").alias("h"))
    per_edition = urls.join(pages, "url").groupBy("edition_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pages"),
        F.sum("h").cast("string").alias("fingerprint"))
    return (editions.select("edition_id")
            .join(per_edition, "edition_id", "left")
            .select("edition_id", F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
                    F.coalesce("fingerprint", F.lit("0")).alias("fingerprint")))


@dataclass(frozen=True)
class ScheduleStore:
    """Where the versioned schedule dataset and its manifest live."""

    root: str

    @property
    def data(self) -> str:
        return f"{self.root.rstrip('/')}/schedule"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/manifest"


def new_version() -> str:
    """A version id that sorts in creation order: UTC microseconds, then a random tag."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def _write_version(df: DataFrame, path: str) -> None:
    # A fresh folder per version: nothing existing is replaced.  The rebalance
    # hint groups rows of an edition into few files while adaptive execution
    # still splits an edition that holds a large share of all rows.
    (df.hint("rebalance", "edition_id").write.mode("errorifexists")
     .partitionBy("edition_id").parquet(path))


def read_manifest(spark: SparkSession, store: ScheduleStore) -> DataFrame | None:
    """The latest manifest: edition_id, n_pages, fingerprint, build_version, built_at."""
    try:
        versions = spark.read.parquet(store.manifest)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = versions.agg(F.max("manifest_version").alias("manifest_version"))
    return (versions.join(latest, "manifest_version", "left_semi")
            .select(F.col("edition_id").cast("bigint"), "n_pages", "fingerprint",
                    F.col("build_version").cast("string"), "built_at"))


def read_store(spark: SparkSession, store: ScheduleStore) -> DataFrame:
    """The current version of every stored edition, edition_id as a regular column.

    The manifest is one row per edition, so the join keeps only the current
    (build_version, edition_id) partitions and the scan prunes the others.
    """
    data = spark.read.parquet(store.data).withColumns({
        "edition_id": F.col("edition_id").cast("bigint"),
        "build_version": F.col("build_version").cast("string")})
    current = read_manifest(spark, store).select("edition_id", "build_version")
    rows = data.join(current, ["edition_id", "build_version"], "left_semi")
    return rows.select("edition_id", *[c for c in data.columns if c != "edition_id"])


def write_editions(spark: SparkSession, editions: DataFrame, crawl: DataFrame,
                   extra: DataFrame, store: ScheduleStore, prints: DataFrame | None = None) -> str:
    """Build the editions (all, or those in ``prints``, the fingerprints taken before) and
    write them as a new version of their partitions.  Returns the version id."""
    version = new_version()
    if prints is None:
        prints = edition_fingerprints(editions, crawl)
    prints = prints.select("edition_id", "n_pages", "fingerprint")
    eds = editions.join(prints.select("edition_id"), "edition_id", "left_semi")
    built = typed_schedule(eds, crawl, extra).withColumn("built_at", F.current_timestamp())
    _write_version(built, f"{store.data}/build_version={version}")
    manifest = prints.withColumns({"build_version": F.lit(version),
                                   "built_at": F.current_timestamp()})
    old = read_manifest(spark, store)
    if old is not None:
        kept = old.join(prints.select("edition_id"), "edition_id", "left_anti")
        manifest = kept.unionByName(manifest)
    # The manifest holds one row per edition; a single file per version.
    (manifest.coalesce(1).write.mode("errorifexists")
     .parquet(f"{store.manifest}/manifest_version={new_version()}"))
    return version


def build_all_editions(spark: SparkSession, editions: DataFrame, crawl: DataFrame,
                       extra: DataFrame, store: ScheduleStore) -> DataFrame:
    """Build every registered edition into the store; return the stored dataset."""
    write_editions(spark, editions, crawl, extra, store)
    return read_store(spark, store)


def changed_editions(spark: SparkSession, editions: DataFrame, crawl: DataFrame,
                     store: ScheduleStore) -> DataFrame:
    """edition_id, n_pages, fingerprint, reason of editions to rebuild: new to the
    store, or built from pages that have changed since."""
    now = edition_fingerprints(editions, crawl)
    old = read_manifest(spark, store)
    if old is None:
        return now.withColumn("reason", F.lit("new"))
    joined = now.join(old.select("edition_id", F.col("fingerprint").alias("old_print")),
                      "edition_id", "left")
    return (joined.where(F.col("old_print").isNull() | (F.col("old_print") != F.col("fingerprint")))
            .withColumn("reason", F.when(F.col("old_print").isNull(), "new").otherwise("changed"))
            .drop("old_print"))


def refresh_changed_editions(spark: SparkSession, editions: DataFrame, crawl: DataFrame,
                             extra: DataFrame, store: ScheduleStore) -> DataFrame:
    """Rebuild only changed editions and upsert their partitions; return the report
    of rebuilt editions (edition_id, n_pages, fingerprint, reason, build_version).
    Nothing is written to the store if no edition changed."""
    todo = materialize(changed_editions(spark, editions, crawl, store), "refresh-todo")
    if todo.isEmpty():
        return todo.withColumn("build_version", F.lit(None).cast("string"))
    version = write_editions(spark, editions, crawl, extra, store, prints=todo)
    return todo.withColumn("build_version", F.lit(version))


def refresh_report(editions: DataFrame, refreshed: DataFrame, stored: DataFrame) -> DataFrame:
    """edition_id, changed, n_rows of every edition after a refresh: whether it was rebuilt, and
    its rows in the store now."""
    rows = stored.groupBy("edition_id").agg(F.count("*").alias("n_rows"))
    return (editions.select("edition_id")
            .join(refreshed.select("edition_id", F.lit(True).alias("changed")), "edition_id", "left")
            .join(rows, "edition_id", "left")
            .select("edition_id", F.coalesce("changed", F.lit(False)).alias("changed"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


# ---- reports over built schedules ------------------------------------------------

def edition_sequence(editions: DataFrame, listed: DataFrame) -> DataFrame:
    """series_id, edition_id, prev_edition_id, place (from 1) of the editions that ``listed`` (edition_id) names.

    Editions follow one another by publication, the smaller edition_id first of two published together.
    A registry without series_id is one series.  Editions without lines are no part of the sequence: a build that failed must
    not look like an edition that dropped every code.
    """
    if "series_id" not in editions.columns:
        editions = editions.withColumn("series_id", F.lit(None).cast("bigint"))
    order = Window.partitionBy("series_id").orderBy("published_at", "edition_id")
    return (editions.join(listed.select("edition_id").distinct(), "edition_id", "left_semi")
            .select("series_id", "edition_id", F.lag("edition_id").over(order).alias("prev_edition_id"),
                    F.row_number().over(order).alias("place")))


def _one_per_code(schedule: DataFrame) -> DataFrame:
    """One row per (edition, reference_number, statistical_code): the first line in
    document order (page lines before extra-code lines)."""
    src_rank = F.when(F.col("line_source") == "pages", 0).otherwise(1)
    first = F.min_by(F.struct("rate", "commodity_name"),
                     F.struct(src_rank, *[F.col(c) for c in DOC_ORDER]))
    return (schedule.where(F.col("reference_number").isNotNull())
            .groupBy("edition_id", "reference_number",
                     F.coalesce("statistical_code", F.lit("")).alias("statistical_code"))
            .agg(first.alias("v"))
            .select("edition_id", "reference_number", "statistical_code",
                    F.col("v.rate").alias("rate"), F.col("v.commodity_name").alias("name")))


def edition_diff(schedule: DataFrame, editions: DataFrame) -> DataFrame:
    """Codes added, removed and changed between each edition and the previous one.

    Columns: edition_id, prev_edition_id, reference_number, statistical_code,
    change ('added', 'removed', 'rate', 'name', 'rate_and_name'), old_rate,
    new_rate, old_name, new_name.  The first edition is compared with nothing
    and gives no rows; an edition without lines is passed over.
    """
    seq = (edition_sequence(editions, schedule).where(F.col("prev_edition_id").isNotNull())
           .select("edition_id", "prev_edition_id"))
    codes = _one_per_code(schedule)
    new = codes.join(seq, "edition_id", "inner").select(
        "edition_id", "prev_edition_id", "reference_number", "statistical_code",
        F.col("rate").alias("new_rate"), F.col("name").alias("new_name"))
    old = codes.join(seq.select(F.col("edition_id").alias("next_id"),
                                F.col("prev_edition_id").alias("edition_id")),
                     "edition_id", "inner").select(
        F.col("next_id").alias("edition_id"), F.col("edition_id").alias("prev_edition_id"),
        "reference_number", "statistical_code",
        F.col("rate").alias("old_rate"), F.col("name").alias("old_name"))
    keys = ["edition_id", "prev_edition_id", "reference_number", "statistical_code"]
    flagged = (new.withColumn("__in_new", F.lit(True))
               .join(old.withColumn("__in_old", F.lit(True)), keys, "full_outer"))
    rate_changed = ~F.col("old_rate").eqNullSafe(F.col("new_rate"))
    name_changed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    change = (F.when(F.col("__in_old").isNull(), "added")
              .when(F.col("__in_new").isNull(), "removed")
              .when(rate_changed & name_changed, "rate_and_name")
              .when(rate_changed, "rate")
              .when(name_changed, "name"))
    return (flagged.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change", "old_rate", "new_rate", "old_name", "new_name"))


def code_lookup(schedule: DataFrame, codes: DataFrame, column: str = "reference_number"
                ) -> DataFrame:
    """Commodity path, unit and rate of the given reference numbers in every edition.

    ``codes`` holds reference numbers as text in any notation (dotted, padded,
    short); they are compared as cleaned codes padded to eight digits.  One row
    per (asked code, edition, schedule line); codes found nowhere give one row
    with NULL edition.
    """
    asked = (codes.select(F.col(column).cast("string").alias("asked"))
             .where(F.col("asked").isNotNull())
             .withColumn("code8", pad_code(clean_code("asked")))
             .dropDuplicates(["asked"]))
    lines = schedule.where(F.col("reference_number").isNotNull()).select(
        "edition_id", "line_source", *DOC_ORDER,
        F.lpad(F.col("reference_number").cast("string"), 8, "0").alias("code8"),
        "reference_number", "statistical_code", "commodity_name", "unit", "rate")
    return asked.join(lines, "code8", "left").select(
        "asked", "code8", "edition_id", "line_source", *DOC_ORDER, "reference_number",
        "statistical_code", "commodity_name", "unit", "rate")


def revision_rates(spec: pe.LayoutSpec, editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Leaf-line rates of every revision of every chapter page of the layout.

    Columns: edition_id, url, fetch_id, fetched_at, table_ord, row_ord, reference_number,
    statistical_code, rate.  Fetches whose body repeats the one before are not parsed
    again; revisions that were later replaced are read too.
    """
    eds = editions.where(F.col("layout") == spec.layout).select("edition_id")
    fetches = crawl.where(F.col("url").rlike(spec.chapter_href)).join(eds, "edition_id", "left_semi")
    pages = (fetches.join(page_revisions(fetches).select("fetch_id"), "fetch_id", "left_semi")
             .select("edition_id", "url", "fetch_id", "fetched_at", "html"))
    tables = tb.parse_tables(pages, keep=["edition_id", "url", "fetch_id", "fetched_at"])
    grid = tb.table_grid(tables)
    named, _ = tb.name_by_position(grid, spec.positional_names, spec.max_table_width)
    code = spec.clean_code("reference_number")
    return (named.where(F.length(code) == 8)
            .select("edition_id", "url", "fetch_id", "fetched_at", "table_ord", "row_ord",
                    digits_int(code).alias("reference_number"),
                    F.coalesce("statistical_code", F.lit("")).alias("statistical_code"),
                    collapse_ws("rate").alias("rate")))


def rate_change_history(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Each leaf code's rate over the fetches of its chapter page, within an edition.

    One row for the first revision that shows the code and one for every later
    one where its rate differs from the previous revision that showed it:
    edition_id, url, reference_number, statistical_code, fetch_id, fetched_at,
    rate, prev_rate, revision (1 for the first).  Two lines of one fetch with
    the same code keep the first rate in table order.
    """
    rates = revision_rates(pe.ROMAN, editions, crawl).unionByName(
        revision_rates(pe.ASPX, editions, crawl))
    key = ["edition_id", "url", "reference_number", "statistical_code"]
    per_fetch = rates.groupBy(*key, "fetch_id", "fetched_at").agg(F.min_by("rate", F.struct("table_ord", "row_ord")).alias("rate"))
    w = Window.partitionBy(*key).orderBy("fetched_at", "fetch_id")
    seq = per_fetch.withColumn("prev_rate", F.lag("rate").over(w)).withColumn(
        "__first", F.row_number().over(w) == 1)
    changes = seq.where(F.col("__first") | ~F.col("rate").eqNullSafe(F.col("prev_rate")))
    return changes.withColumn("revision", F.row_number().over(w)).select(
        *key, "fetch_id", "fetched_at", "rate", "prev_rate", F.col("revision").cast("int"))
