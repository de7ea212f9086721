"""Keep the current-page table up to date from a stream of page fetches.

The table holds one narrow row per URL: which fetch is current, and how many good and
failed fetches there were.  Each micro-batch merges its own fetches with the table as the batch
before left it and writes the result as the next version; page bodies are written once, with the
batch that brought them.  No body is ever part of a merge or of the stream's state.

The checkpoint folder holds the source offsets.  A batch that is run again after a failure starts from the same
version and fetches as before, so every input row is counted exactly once, and a late row with an older
``fetched_at`` never replaces a newer version.  No file is rewritten or deleted; versions that no reader needs
any more can be expired like any other files.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schedkit.sources.pages import good_fetch

CURRENT_COLUMNS = ["url", "fetch_id", "edition_id", "fetched_at", "html", "n_good", "n_failed"]


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest: table versions, page bodies, failed fetches and stream checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root.rstrip('/')}/current_pages"

    @property
    def bodies(self) -> str:
        return f"{self.root.rstrip('/')}/bodies"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/failed_fetches"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def fetch_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Stream of page fetches from Parquet files arriving in the folder ``path``.

    ``path`` may be a pattern; ``base_path`` is then the folder below which folder names such as
    ``month=3`` are columns.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_version(spark: SparkSession, paths: IngestPaths, before: int | None = None
                       ) -> DataFrame | None:
    """The newest version of the narrow table (the newest of batches earlier than ``before``):
    url, cur (fetched_at, fetch_id, edition_id, written), n_good, n_failed."""
    try:
        versions = spark.read.parquet(paths.table)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.agg(F.max(F.struct("batch", "written_at"))).first()[0]
    if newest is None:
        return None
    return (versions.where((F.col("batch") == newest.batch) & (F.col("written_at") == newest.written_at))
            .drop("batch", "written_at"))


def _merge_batch(paths: IngestPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch={batch_id}/written_at={time.time_ns()}"
        good = good_fetch()
        batch.persist()
        fresh = batch.groupBy("url").agg(
            F.max(F.when(good, F.struct("fetched_at", "fetch_id", "edition_id", F.lit(version).alias("written"))))
            .alias("cur"),
            F.count(F.when(good, 1)).alias("n_good"), F.count(F.when(~good, 1)).alias("n_failed"))
        (batch.where(good).join(fresh.select(F.col("cur.fetch_id").alias("fetch_id")), "fetch_id", "left_semi")
         .select("fetch_id", "html", F.lit(version).alias("written"))
         .write.mode("errorifexists").parquet(f"{paths.bodies}/{version}"))
        (batch.where(~good)
         .select("fetch_id", "url", "edition_id", "fetched_at", "stored_at", "http_status")
         .write.mode("errorifexists").parquet(f"{paths.quarantine}/{version}"))
        earlier = read_table_version(batch.sparkSession, paths, batch_id)
        merged = fresh if earlier is None else fresh.unionByName(earlier).groupBy("url").agg(
            F.max("cur").alias("cur"), F.sum("n_good").alias("n_good"), F.sum("n_failed").alias("n_failed"))
        merged.write.mode("errorifexists").parquet(f"{paths.table}/{version}")
        batch.unpersist()
    return write


def start_ingest(fetches: DataFrame, paths: IngestPaths, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the query that merges each micro-batch of the fetch stream into the table."""
    writer = fetches.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(_merge_batch(paths))
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def read_current(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The current page of every URL with a good fetch, with its body."""
    pages = read_table_version(spark, paths).where(F.col("cur").isNotNull()).select("url", "cur.*", "n_good", "n_failed")
    bodies = spark.read.parquet(paths.bodies).select("fetch_id", "written", "html")
    return pages.join(bodies, ["fetch_id", "written"]).select(*CURRENT_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Failed fetches, one row per fetch (those of a batch that ran twice are read once)."""
    return spark.read.parquet(paths.quarantine).dropDuplicates(["fetch_id", "batch"])
