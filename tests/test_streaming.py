"""The streamed current-page table equals the batch one, across stops and restarts."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from schedkit import jobs
from schedkit.streaming import current_pages as sc


def _write_parts(table, folder, parts, start):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start=start):
        pq.write_table(table.take(part), os.path.join(folder, f"fetches-{i:03d}.parquet"))


def _rows(df):
    cols = ["url", "fetch_id", "edition_id", "fetched_at", "n_good", "n_failed"]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_resumes_without_double_counting(spark, data_root, store):
    tables = f"{data_root}/sf0.01"
    crawl = pq.read_table(f"{tables}/crawl_pages.parquet")
    n = crawl.num_rows
    # Rows arrive out of fetch order: newest first in the first files, so late
    # rows with older fetched_at come after the versions that replace them.
    order = sorted(range(n), key=lambda i: (-(i % 7), i))
    parts = [order[i:i + n // 6 + 1] for i in range(0, n, n // 6 + 1)]
    arriving = os.path.join(store, "arriving")
    root = os.path.join(store, "ingest")

    _write_parts(crawl, arriving, parts[:3], 0)
    first = jobs.crawl_ingest_stream(spark, tables, root=root, source=arriving,
                                     max_files_per_trigger=1)
    assert first.count() > 0

    # Restart after a stop: the same root resumes from its checkpoint.
    _write_parts(crawl, arriving, parts[3:], 3)
    again = jobs.crawl_ingest_stream(spark, tables, root=root, source=arriving,
                                     max_files_per_trigger=2)
    assert _rows(again) == _rows(jobs.current_pages(spark, tables))

    # One narrow row per URL, also after the restart.
    stored = sc.read_table_version(spark, sc.IngestPaths(root))
    assert stored.count() == stored.select("url").distinct().count()
    assert "html" not in str(stored.schema)

    full = jobs.current_pages(spark, tables).select("url", "html")
    joined = again.select("url", F.col("html").alias("streamed")).join(full, "url")
    assert joined.where(~F.col("streamed").eqNullSafe(F.col("html"))).count() == 0

    failed = sc.read_quarantine(spark, sc.IngestPaths(root))
    crawl_df = spark.read.parquet(f"{tables}/crawl_pages.parquet")
    bad = crawl_df.where(~((F.col("http_status") == 200) & F.col("html").isNotNull()))
    assert sorted(r[0] for r in failed.select("fetch_id").collect()) == sorted(
        r[0] for r in bad.select("fetch_id").collect())


def test_streams_a_table_of_one_or_many_files(spark, store):
    rows = [(n, f"https://example.org/{n % 3}", None, datetime.datetime(2024, 1, 1 + n), 200 if n % 4 else 500, f"page {n}")
            for n in range(12)]
    crawl = spark.createDataFrame(rows, "fetch_id long, url string, edition_id long, fetched_at timestamp, http_status int, "
                                        "html string").withColumn("stored_at", F.col("fetched_at"))
    folder, parts = os.path.join(store, "folder"), os.path.join(store, "parts")
    crawl.repartition(3).write.parquet(f"{folder}/crawl_pages.parquet")
    crawl.repartition(2).write.partitionBy("http_status").parquet(f"{parts}/crawl_pages.parquet")
    os.makedirs(single := os.path.join(store, "single"))
    pq.write_table(crawl.toArrow(), f"{single}/crawl_pages.parquet")
    for tables in (single, folder, parts):
        streamed = jobs.crawl_ingest_stream(spark, tables)
        assert _rows(streamed) == _rows(jobs.current_pages(spark, tables)) and streamed.count() == 3
