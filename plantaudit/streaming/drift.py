"""Continuous drift monitoring: each week of streamed readings against a fixed base period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators import drift as D
from plantaudit.operators import features as FE
from plantaudit.operators import ingest as IN
from plantaudit.session import cut_lineage
from plantaudit.sources import store
from plantaudit.streaming.readings import by_day, days_of, read_stream, run_to_end

WEEKS = "week date, readings bigint, drifted_features array<string>, drift_pct double, retrain boolean"


def judge_weeks(counts: DataFrame, base: DataFrame, limit: float = 30.0) -> DataFrame:
    """One row per week in ``counts`` (week, feature, value, n): readings, drifted_features, drift_pct, retrain."""
    tests = D.ks_test(D.ks_against_base(counts, base, ["week"]))
    order = F.array(*[F.lit(f) for f in S.FEATURES])
    drifted = F.collect_set(F.when(F.col("drift_detected"), F.col("feature")))
    weeks = tests.groupBy("week").agg(F.max("n_current").alias("readings"), drifted.alias("found"))
    pct = 100.0 * F.size("found") / len(S.FEATURES)
    return weeks.select("week", "readings", F.array_intersect(order, "found").alias("drifted_features"),
                        pct.alias("drift_pct"), (pct > limit).alias("retrain"))


def drift_stream(spark: SparkSession, table: str, out_root: str, fills: dict, base: DataFrame, start: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Count each new reading from ``start`` on into its week, and keep the table of weeks current.

    Features are imputed with the fixed ``fills``; ``base`` holds the base period as ``feature_counts``. Under
    ``out_root``, every micro-batch writes the ids it saw, its own counts per week and the weeks these change. A batch
    that is repeated after a stop writes the same files again, and copies of a reading are dropped however late they
    come. Readings without a time are in no week.
    """
    seen, counts, weeks = (os.path.join(out_root, name) for name in ("seen", "counts", "weeks"))

    def of_batch(path: str, batch_id: int) -> str:
        return os.path.join(path, f"batch={batch_id}")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.where(F.col("ts") >= F.to_timestamp(F.lit(start)))
        rows, days = batch.dropDuplicates(["reading_id"]).withColumn("day", F.to_date("ts")), days_of(batch)
        if store.exists(session, seen):
            # Copies share their time, so only the days that the batch touches are read.
            old = session.read.schema("reading_id bigint, batch bigint, day date").parquet(seen)
            rows = rows.join(old.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("reading_id"), "reading_id", "left_anti")
        rows = cut_lineage(rows)
        by_day(rows.select("reading_id", "day"), len(days)).write.mode("overwrite").partitionBy("day").parquet(of_batch(seen, batch_id))
        prepared = FE.impute(FE.derive_features(rows), fills).withColumn("week", F.to_date(F.date_trunc("week", "ts")))
        D.feature_counts(prepared, S.FEATURES, ["week"]).write.mode("overwrite").parquet(of_batch(counts, batch_id))

        every = session.read.schema("week date, feature string, value double, n bigint, batch bigint").parquet(counts)
        changed = [r.week for r in every.where(F.col("batch") == batch_id).select("week").distinct().collect()]
        if changed:
            total = every.where((F.col("batch") <= batch_id) & F.col("week").isin(changed)).groupBy("week", "feature", "value").agg(F.sum("n").alias("n"))
            judge_weeks(cut_lineage(total), base).withColumn("of", F.col("week")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("of").parquet(weeks)

    stream = IN.normalise_readings(read_stream(spark, table, files_per_trigger))
    run_to_end(stream, update, os.path.join(out_root, "_checkpoints", "drift"))
    if not store.exists(spark, weeks):
        return spark.createDataFrame([], WEEKS)
    return spark.read.schema(WEEKS).parquet(weeks).drop("of")
