"""Structured Streaming jobs over arriving readings: curated ingest, scoring, alerts, hourly rates.

Sources are parquet folders read with the declared readings schema. Progress
is kept in a checkpoint location, so a stopped query resumes where it left
off. Sinks are written with ``foreachBatch``: each micro-batch is first
reduced to reading_ids the sink does not hold yet (an anti join on the ids of
the days the batch touches), which makes a replayed batch a no-op and drops
redelivered copies however late they come, without keeping every id ever seen
in streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantaudit import schema as S
from plantaudit.functions.columns import among
from plantaudit.operators import features as FE
from plantaudit.operators import forest as FO
from plantaudit.operators import ingest as IN
from plantaudit.sources import store


def read_stream(spark: SparkSession, table: str, files_per_trigger: int | None = None, megabytes: int = 512) -> DataFrame:
    """Stream a readings table, a single file or a folder of files, in arrival order with the declared schema.

    A micro-batch takes the files that wait, up to about ``megabytes`` in all, or else ``files_per_trigger`` of them. Each
    batch looks up the ids of the days it touches, so a backlog should not be cut into many small ones.
    """
    limit = ("maxBytesPerTrigger", megabytes << 20) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.format("parquet").schema(S.READINGS).option(*limit)
    if not store.is_folder(spark, table):  # a stream's source is a folder, here filtered to the one file
        table, name = os.path.split(table)
        reader = reader.option("pathGlobFilter", name)
    return reader.load(table)


def days_of(batch: DataFrame) -> list:
    return [r["day"] for r in batch.select(F.to_date("ts").alias("day")).distinct().collect()]


def by_day(rows: DataFrame, days: int) -> DataFrame:
    """Bring the rows of each ``day`` together, in several tasks if there are few ``days``.

    Otherwise every task of a micro-batch would write a file for every day.
    """
    parts = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(days, 1))
    return rows.repartition("day", F.pmod(F.xxhash64("reading_id"), F.lit(parts)))


def _append_new(sink: str, transform=None):
    """Append the rows of a batch (one per reading_id) whose id the sink does not hold yet."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, days = batch.dropDuplicates(["reading_id"]).withColumn("day", F.to_date("ts")), days_of(batch)
        if store.exists(spark, sink):
            seen = spark.read.schema("reading_id bigint, day date").parquet(sink).where(among("day", days))
            new = new.join(seen.select("reading_id"), "reading_id", "left_anti")
        if transform is not None:
            new = transform(new)
        by_day(new, len(days)).write.mode("append").partitionBy("day").parquet(sink)
    return write


def run_to_end(stream: DataFrame, fn, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(spark: SparkSession, table: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Append each new reading_id, normalised, to the curated table under ``out_root/curated``."""
    sink = os.path.join(out_root, "curated")
    stream = IN.normalise_readings(read_stream(spark, table, files_per_trigger))
    run_to_end(stream, _append_new(sink), os.path.join(out_root, "_checkpoints", "ingest"))
    return _read_sink(spark, sink, S.READINGS)


def _read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of a sink, which may have had nothing to write yet."""
    if not store.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def score_stream(spark: SparkSession, table: str, out_root: str, fills: dict, forest: FO.CompiledForest,
                 alerts_only: bool = False, files_per_trigger: int | None = None) -> DataFrame:
    """Prepare each new reading with fixed fill values, score it, and append it (or only alerts)."""
    name = "alerts" if alerts_only else "scored"
    sink = os.path.join(out_root, name)
    stream = IN.normalise_readings(read_stream(spark, table, files_per_trigger))

    def transform(new: DataFrame) -> DataFrame:
        prepared = FE.impute(FE.derive_features(new), fills).select(
            *FE.PREPARED_COLUMNS, "received_at", "day")
        scored = FO.score(prepared, forest)
        if alerts_only:
            scored = scored.where(F.col("prediction") == 1)
        return scored

    run_to_end(stream, _append_new(sink, transform), os.path.join(out_root, "_checkpoints", name))
    nothing = spark.createDataFrame([], S.READINGS).withColumn("day", F.to_date("ts"))
    return _read_sink(spark, sink, transform(nothing).schema)


def _latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    if not store.exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("batch="))
    if before is not None:
        names = [n for n in names if int(n.split("=", 1)[1]) < before]
    return os.path.join(folder, names[-1]) if names else None


def failure_rate_stream(spark: SparkSession, table: str, out_root: str, files_per_trigger: int | None = None,
                        lateness: str = "8 days", window: str = "1 hour") -> DataFrame:
    """Hourly readings, failures and failure rate per machine type, in event time.

    A watermark of ``lateness`` on ts bounds the de-duplication state and the
    window state: rows up to that late are still counted, and copies of a
    reading (same id and ts) are dropped while its window is open. Updated
    windows are merged into the sink table each micro-batch. State is only
    freed between batches, so these are kept smaller than in the other jobs.
    """
    sink = os.path.join(out_root, "failure_rates")
    stream = IN.normalise_readings(read_stream(spark, table, files_per_trigger, 128))
    agg = (stream.withWatermark("ts", lateness)
           .dropDuplicates(["reading_id", "ts"])
           .groupBy(F.window("ts", window).alias("w"), "machine_type")
           .agg(F.count(F.lit(1)).alias("readings"), F.sum("failure").cast("long").alias("failures")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch publishes a full new version of the (small, windows x
        # types) table under batch=<id>; a replayed batch rewrites only its own
        # version, and readers take the newest one.
        spark_ = batch.sparkSession
        upd = batch.select(F.col("w.start").alias("window_start"), "machine_type", "readings", "failures")
        previous = _latest_version(spark_, sink, before=batch_id)
        if previous is not None:
            old = spark_.read.parquet(previous)
            keep = old.alias("o").join(upd.alias("u"), (F.col("o.window_start") == F.col("u.window_start"))
                                       & F.col("o.machine_type").eqNullSafe(F.col("u.machine_type")), "left_anti")
            upd = keep.unionByName(upd)
        upd.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id:012d}"))

    q = agg.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "rates")) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    latest = _latest_version(spark, sink)
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, machine_type string, readings long, "
                                         "failures long, failure_rate double")
    return spark.read.parquet(latest).select(
        "window_start", "machine_type", "readings", "failures",
        (F.col("failures") / F.col("readings")).alias("failure_rate"))
