"""Named queries on what the saved model's alerts are worth to operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantaudit.operators import alerts as A
from plantaudit.plans.common import scored


def alert_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """For every machine failure, whether the model had warned of that machine, and how many hours ahead."""
    return A.alert_lead_times(scored(spark, root))


def alert_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per machine type, the highest alert threshold that misses at most 8 % of failures, and its false alarms."""
    return A.alert_thresholds(scored(spark, root))
