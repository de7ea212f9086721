"""A stored fill-down of an event log that late events can correct.

The log is cut into stretches of time, each stored as files of its own.  A small manifest keeps for every stretch
where it starts, its last observation and the value carried into it.  Late events go to their stretches; from the manifest alone
follows which later stretches see another value now, and only those are read and written again.  Files
are never changed or removed: an update writes new ones and a new manifest.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedkit.operators.carry import carry_forward, range_buckets
from schedkit.session import materialize, run_dir

# Rows are in the order of this key; NULL comes first.
_KEY = ["ts", "event_id"]
_FIRST_STRETCH = 0


def _latest(observed: Column) -> Column:
    """The last observation of some rows: its place in the order and its value, the largest of those that tie."""
    return F.max(F.when(observed.isNotNull(), F.struct(*_KEY, observed.alias("value"))))


def _with_carry(stretches: DataFrame) -> DataFrame:
    """``stretches`` with the value carried into each: the last one observed in any stretch before it."""
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    return stretches.withColumn("carried", F.last("last.value", ignorenulls=True).over(before))


def _filled(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """The rows (event_id, ts, observed, stretch, ...) with the last value observed at or before each."""
    local = carry_forward(rows, {"found": F.col("observed")}, _KEY, ["stretch"])
    return (local.join(manifest.select("stretch", "carried"), "stretch")
            .withColumn("last_value", F.coalesce("found", "carried")).drop("found", "carried"))


def create(spark: SparkSession, events: DataFrame, stretches: int) -> str:
    """Stores the fill-down of ``events`` (event_id, ts, observed) and returns the store's folder."""
    root = run_dir(spark, "fill-store")
    rows = range_buckets(events.select(*_KEY, "observed"), _KEY, stretches, "stretch")
    manifest = materialize(_with_carry(rows.groupBy("stretch").agg(
        F.min(F.struct(*_KEY)).alias("start"), _latest(F.col("observed")).alias("last"))), "first-stretches")
    _write(_filled(rows, manifest), f"{root}/rows/version=0")
    manifest.withColumn("version", F.lit(0)).coalesce(1).write.parquet(f"{root}/manifest/0")
    return root


def _write(rows: DataFrame, path: str) -> None:
    rows.select(*_KEY, "observed", "last_value", "stretch").write.partitionBy("stretch").parquet(path)


def _manifest(spark: SparkSession, root: str, update: int) -> DataFrame:
    """One row a stretch: stretch, start, last, carried, and the version of its files."""
    return spark.read.parquet(f"{root}/manifest/{update}")


def read(spark: SparkSession, root: str, update: int, only: DataFrame | None = None) -> DataFrame:
    """The stored rows after an update (0 is the first result), of all stretches or those of ``only``."""
    current = _manifest(spark, root, update).select("version", "stretch")
    if only is not None:
        current = current.join(only.select("stretch"), "stretch", "left_semi")
    rows = spark.read.schema("ts timestamp, event_id long, observed double, last_value double, version int, stretch int").parquet(f"{root}/rows")
    # The manifest is small, so the scan reads only the folders that it names.
    return rows.join(F.broadcast(current), ["version", "stretch"], "left_semi")


def _placed(late: DataFrame, manifest: DataFrame) -> DataFrame:
    """Late events with the stretch that each falls into; those before all stretches go to the first.

    The starts of the stretches are put among the events and carried forward, like any other value.
    """
    spark = late.sparkSession
    marks = manifest.select("start.*", F.lit(None).cast("double").alias("observed"), F.col("stretch").alias("mark"))
    both = late.withColumn("mark", F.lit(None).cast("int")).withColumn("is_late", F.lit(True)).unionByName(
        marks.withColumn("is_late", F.lit(False)))
    ranged = range_buckets(both, _KEY, int(spark.conf.get("spark.sql.shuffle.partitions")), "slice")
    first = manifest.agg(F.min("stretch")).first()[0] or _FIRST_STRETCH
    return (carry_forward(ranged, {"stretch": F.col("mark")}, _KEY, bucket="slice").where("is_late")
            .select(*_KEY, "observed", F.coalesce("stretch", F.lit(first)).alias("stretch")))


def add_late(spark: SparkSession, root: str, update: int, late: DataFrame) -> DataFrame:
    """Brings ``late`` events into the store as update number ``update`` (from 1) and reports what changed.

    Afterwards the store equals the fill-down of all events so far, whatever the order they came in.  Returns event_id, ts,
    change, old_value and new_value: ``new`` for the late events, ``changed`` for stored ones whose value is another now, NULL
    included.  Stretches without late events keep their files unless the value carried into them changed.
    """
    old = _manifest(spark, root, update - 1)
    arrived = materialize(_placed(late.select(*_KEY, "observed"), old), "late-events")
    found = arrived.groupBy("stretch").agg(F.min(F.struct(*_KEY)).alias("late_start"), _latest(F.col("observed")).alias("late_last"))
    merged = old.withColumnRenamed("carried", "old_carried").join(found.withColumn("hit", F.lit(True)), "stretch", "full").select(
        "stretch", F.least("start", "late_start").alias("start"), F.greatest("last", "late_last").alias("last"), "old_carried",
        "version", F.coalesce("hit", F.lit(False)).alias("hit"))
    changed = F.col("hit") | ~F.col("carried").eqNullSafe(F.col("old_carried"))
    manifest = materialize(_with_carry(merged).withColumn("rewritten", changed), "stretches")
    touched = manifest.where("rewritten")

    stored = read(spark, root, update - 1, touched).select(*_KEY, "observed", "stretch", F.col("last_value").alias("old_value"),
                                                           F.lit(False).alias("is_new"))
    rows = stored.unionByName(arrived.withColumns({"old_value": F.lit(None).cast("double"), "is_new": F.lit(True)}))
    filled = materialize(_filled(rows, touched), "corrected-stretches")
    _write(filled, f"{root}/rows/version={update}")
    (manifest.select("stretch", "start", "last", "carried", F.when(F.col("rewritten"), update).otherwise(F.col("version")).alias("version"))
     .coalesce(1).write.parquet(f"{root}/manifest/{update}"))
    return (filled.where(F.col("is_new") | ~F.col("old_value").eqNullSafe(F.col("last_value")))
            .select("event_id", "ts", F.when(F.col("is_new"), "new").otherwise("changed").alias("change"), "old_value",
                    F.col("last_value").alias("new_value")))
