import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schedkit.llm import warc
from schedkit.session import run_dir

PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://a.example/\r\nX: y", ""),
         (4, "http://b.example/", "<p>é</p>"), (5, "u", "x" * 3_000_000), (6, "u", "WARC/1.1\r\n\r\n\r\n"),
         (6, "u", "WARC/1.1\r\n\r\n\r\n"), (None, "v", "no id")]


@pytest.mark.parametrize("least, revisits", [(0, {1: 4, 2: 3}), (5, {1: 4}), (100, {})])
def test_round_trip(spark, least, revisits):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(pages, run_dir(spark, "warc-test"), least)
    rows = sorted(warc.read_archives(archives, 1000).collect(), key=lambda r: r.page_id or 0)
    assert len(rows) == len(PAGES)
    for row, (page_id, _, html) in zip(rows, sorted(PAGES, key=lambda p: p[0] or 0)):
        body = (html or "").encode()
        assert (row.page_id, row.payload_bytes) == (page_id, len(body))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.refers_to == revisits.get(page_id)
        assert row.record_type == ("revisit" if page_id in revisits else "response")
        assert row.payload == (None if page_id in revisits else body)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none, run_dir(spark, "warc-none"))).count() == 0


def test_every_record_has_one_owner():
    rng = random.Random(6)
    records = [warc.warc_record(i, "u", rng.randbytes(rng.randrange(4000)), None, "2020-01-01T00:00:00Z")
               for i in range(60)]
    # Made-up damage: bytes between records that look like the start of a member.
    data = b"".join(r + (b"\x1f\x8b\x08" * 3 if i % 7 == 0 else b"") for i, r in enumerate(records))
    wanted = [gzip.decompress(r) for r in records]
    for size in (1, 997, 5000, len(data)) if len(data) < 200_000 else (997, 5000, len(data)):
        found = []
        for start in range(0, len(data), size):
            reader = warc._Reader(pa.BufferReader(data))
            found += warc.records_starting_in(reader, start, min(start + size, len(data)))
        assert found == wanted


def test_range_may_reach_past_the_file():
    record = warc.warc_record(1, "u", b"x", None, "2020-01-01T00:00:00Z")
    assert len(list(warc.records_starting_in(warc._Reader(pa.BufferReader(record)), 0, 1 << 40))) == 1


def test_ranges_are_read_in_many_tasks(spark):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "sha2(cast(id AS string), 512) AS html")
    archives = warc.write_archives(pages, run_dir(spark, "warc-tasks"))
    tasks = warc.read_archives(archives, 2_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and len(tasks) >= 8


def test_revisit_without_length_or_digest():
    record = (b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Target-URI: u\r\nContent-Length: 19\r\n\r\n"
              b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\n")
    assert warc.parse_record(record) == (None, "u", "revisit", None, None, None, None)
