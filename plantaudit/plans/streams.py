"""Named queries that run the streaming jobs over the readings folder to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators import drift as D
from plantaudit.operators import features as FE
from plantaudit.plans.common import clean, fills, saved_forest
from plantaudit.plans.drift import PERIOD_CUTOFF, is_base
from plantaudit.session import cut_lineage, fresh_folder
from plantaudit.sources.tables import table_path
from plantaudit.streaming import readings as ST
from plantaudit.streaming.drift import drift_stream


def stream_ingest_readings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ST.ingest_stream(spark, table_path(root, "readings"), out_root or fresh_folder(spark, "stream-ingest"))


def stream_score_readings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = ST.score_stream(spark, table_path(root, "readings"), out_root or fresh_folder(spark, "stream-score"), fills(spark, root),
                          saved_forest(spark, root))
    return out.select("reading_id", "machine_type", "failure", "failure_prob", "no_failure_prob", "prediction")


def stream_alert_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = ST.score_stream(spark, table_path(root, "readings"), out_root or fresh_folder(spark, "stream-alerts"), fills(spark, root),
                          saved_forest(spark, root), alerts_only=True)
    return out.select("reading_id", "machine_id", "site", "ts", "received_at", "failure_prob")


def stream_failure_rates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ST.failure_rate_stream(spark, table_path(root, "readings"), out_root or fresh_folder(spark, "stream-rates"))


def stream_drift_monitor(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each streamed week against the base quarter: which features drifted, and whether to retrain the model."""
    rows = clean(spark, root)
    known = fills(spark, root)
    base = cut_lineage(D.feature_counts(FE.impute(FE.derive_features(rows.where(is_base())), known), S.FEATURES))
    return drift_stream(spark, table_path(root, "readings"), out_root or fresh_folder(spark, "stream-drift"), known, base, PERIOD_CUTOFF)
