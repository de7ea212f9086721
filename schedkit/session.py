"""Session defaults and the shared work folder used for written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package relies on.  Adaptive execution re-plans joins
# at run time: a join side whose materialised size is under the adaptive
# broadcast threshold is broadcast, larger sides stay sort-merge.  Skewed
# shuffle partitions are split.  Page bodies compress well in shuffle files
# but are parsed by CPU-bound Python, so shuffle partitions are merged to a
# smaller target than the default: a partition of pages stays a task of
# seconds rather than minutes, and small crawls still spread over all cores.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "schedkit", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for written intermediates.

    It is the session's checkpoint folder (``spark.checkpoint.dir``); jobs
    never fall back to a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to a fresh folder under the shared
    folder and return a DataFrame reading it back.

    This cuts the lineage like a checkpoint (a lost executor costs a re-read,
    not a recomputation of the pages parsed so far), but the plan runs only
    once - an eager ``checkpoint()`` of an unpersisted DataFrame runs it twice,
    once to count and once to write - and later steps read only the columns
    they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
