"""Named queries on feature drift between a base and a current period of prepared readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators import drift as D
from plantaudit.plans.common import prepared
from plantaudit.session import cut_lineage, fresh_folder
from plantaudit.sources import store

# Readings before this instant form the base period; the rest the current one.
PERIOD_CUTOFF = "2026-04-01 00:00:00"


def is_base(cutoff: str = PERIOD_CUTOFF) -> Column:
    return F.col("ts") < F.to_timestamp(F.lit(cutoff))


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    return D.ks_statistic_sided(prepared(spark, root), S.FEATURES, is_base())


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    return D.ks_test(ks_statistic(spark, root)).select("feature", "ks_statistic", "p_value", "drift_detected")


def drift_moments(spark: SparkSession, root: str) -> DataFrame:
    return D.moments_sided(prepared(spark, root), S.FEATURES, is_base())


def _report(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_report_sided(prepared(spark, root), S.FEATURES, is_base())


def drift_report(spark: SparkSession, root: str, out_root: str | None = None, run_id: int = 1) -> DataFrame:
    """The drift table, also written as CSV with a header under ``out_root/drift/run_id=<id>``."""
    report = cut_lineage(_report(spark, root))
    store.write_run_table(report.coalesce(1), out_root or fresh_folder(spark, "drift"), "drift", run_id, fmt="csv")
    return report


def drift_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_summary(_report(spark, root))


def drift_status(spark: SparkSession, root: str) -> DataFrame:
    report = cut_lineage(_report(spark, root))
    return D.drift_status(report, D.drift_summary(report))


def drift_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    return D.month_over_month(prepared(spark, root), S.FEATURES, ["site"])


def approx_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return D.approx_ks_report(prepared(spark, root), S.FEATURES, is_base())
