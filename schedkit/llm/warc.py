"""Web archives (WARC files): a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own.  An archive is read in byte ranges by independent tasks: a task looks
for the first bytes of a gzip member, accepts a candidate only if it decodes to the start of a WARC record, and
owns the records that start inside its range, reading on past the range's end to finish the last one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.session import materialize, run_dir
from schedkit.sources.tables import read_table

_MEMBER = b"\x1f\x8b\x08"
_READ = 1 << 20
_DECODED = 1 << 16
_RANGES_IN_A_TASK = 32
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long,"
            " payload_digest string, payload binary")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that all tasks can reach."""
    if re.match(r"file:/(?!//)", uri):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(lines: dict[str, object]) -> bytes:
    clean = {k: re.sub(r"[\x00-\x20\x7f]+", "%20", str(v)) if k.endswith("URI") else v for k, v in lines.items()}
    return "".join(f"{k}: {v}\r\n" for k, v in clean.items() if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the
    response with the same payload and keeps only the HTTP header."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    header = _fields({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)})
    return gzip.compress(b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html) and returns the archives
    (path, bytes, records).

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``least_revisit_bytes``, the one with the largest page_id is stored and the others revisit
    it.  ``folder`` must be reachable by all tasks.  Each task writes one archive under a name of its own; a
    task that is run again writes another, and only archives of finished tasks are returned.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that repeat: one row each, however many pages have them.
    repeated = materialize(
        keyed.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored")).alias("refers_to")
    planned = keyed.join(repeated, "digest", "left").select("page_id", "url", F.col("payload").cast("binary"), refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, size, records, file = f"{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                page_id, url, body, stored = (x.as_py() for x in row)
                file = file or store.open_output_stream(f"{path}/{name}", compression=None)
                size += file.write(warc_record(page_id, url, body, stored, date))
                records += 1
        if file:
            file.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    return materialize(planned.mapInArrow(write, "path string, bytes long, records long"), "archives")


class _Reader:
    """Bytes of a file by position, read in large pieces."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._data = 0, b""

    def at(self, position: int, length: int) -> bytes:
        """Up to ``length`` bytes from ``position``; fewer only at the end of the file."""
        length = min(length, self.size - position)
        offset = position - self._start
        if offset < 0 or offset + length > len(self._data):
            self._data = self._file.read_at(max(length, min(_READ, self.size - position)), position)
            self._start, offset = position, 0
        return self._data[offset:offset + length]


def _member(reader: _Reader, position: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``position`` and the member's end, or None if
    these bytes only look like one."""
    decoder, parts, at = zlib.decompressobj(31), [], position
    try:
        while not decoder.eof:
            piece = reader.at(at, _DECODED)
            if not piece:
                return None
            parts.append(decoder.decompress(piece))
            at += len(piece)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, at - len(decoder.unused_data)) if record.startswith(b"WARC/") else None


def records_starting_in(reader: _Reader, start: int, end: int) -> Iterator[bytes]:
    """All WARC records whose member starts at or after ``start`` and before ``end``."""
    at, end = start, min(end, reader.size)
    while at < end:
        piece = reader.at(at, _DECODED)
        found = piece.find(_MEMBER)
        if found < 0:
            # The mark may begin in the last two bytes.
            at += max(len(piece) - len(_MEMBER) + 1, 1)
            continue
        at += found
        if at >= end:
            return
        member = _member(reader, at)
        if member is None:
            at += 1
            continue
        yield member[0]
        at = member[1]


class _Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def _header(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse_record(record: bytes) -> _Record:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _header(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        found = re.search(r"urn:page:(-?\d+)", fields.get(name, ""))
        return int(found[1]) if found else None

    if fields["warc-type"] == "revisit":
        length, digest, payload = _header(http).get("content-length"), fields.get("warc-payload-digest"), None
        length, digest = length and int(length), digest and digest.removeprefix("sha1:")
    else:
        length, digest = len(payload), payload_digest(payload)
    return _Record(page("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"],
                   page("warc-refers-to"), length, digest, payload)


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """The records of archives (path, bytes), read in ranges of ``range_bytes``.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload.  The digest of a
    response is taken from the payload read; a revisit has no payload, and its length and digest are those on
    record, null if it names none.  Bytes that are not part of a record are passed over.  No archives give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for part in batch.to_pylist():
                store, path = open_store(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in records_starting_in(_Reader(file), part["start"], part["start"] + range_bytes):
                        rows.append(parse_record(record)._asdict())
                        held += len(record)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = (archives.filter("bytes > 0")
              .select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1,
                                                   F.lit(range_bytes).cast("long"))).alias("start")))
    # Ranges are tiny rows that stand for much work; without a number, Spark would merge them into few tasks.
    n = ranges.count()
    tasks = max(min(n, 4 * ranges.sparkSession.sparkContext.defaultParallelism), -(-n // _RANGES_IN_A_TASK), 1)
    return ranges.repartition(tasks).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ``pages`` table to web archives and reads their records back."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc"))
    return read_archives(archives).drop("url", "payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
