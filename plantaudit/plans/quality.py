"""Named queries: ingest, validation, profiling and feature preparation of readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators import features as FE
from plantaudit.operators import ingest as IN
from plantaudit.operators import profile as PR
from plantaudit.plans.common import clean, prepared
from plantaudit.session import fresh_folder
from plantaudit.sources.tables import read_raw_readings


def ingest_readings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the curated readings by day of ts under ``out_root/curated``, and return them.

    The declared schema is bound by name; rows are validated, normalised and de-duplicated.
    """
    path = os.path.join(out_root or fresh_folder(spark, "readings"), "curated")
    curated = IN.clean_readings(read_raw_readings(spark, root), validate=True)
    IN.write_curated(curated, path)
    return spark.read.schema(curated.schema).parquet(path)


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per required column with its presence; raises when any is absent or there are no rows."""
    raw = read_raw_readings(spark, root)
    report = IN.required_columns_report(raw)
    IN.require_columns(raw)
    return spark.createDataFrame(report, "column_name string, present boolean")


def dataset_size_grade(spark: SparkSession, root: str) -> DataFrame:
    return PR.dataset_size_grade(clean(spark, root, []))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.null_profile(FE.derive_features(clean(spark, root)))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return PR.class_distribution(clean(spark, root, ["failure"]))


def failure_mode_totals(spark: SparkSession, root: str) -> DataFrame:
    return PR.failure_mode_totals(clean(spark, root, ["twf", "hdf", "pwf", "osf", "rnf"]))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.dataset_profile(clean(spark, root))


def encode_machine_type(spark: SparkSession, root: str) -> DataFrame:
    return FE.encode_machine_type(clean(spark, root, ["machine_type"]))


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    return prepared(spark, root)


def failure_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    return FE.failure_rule_flags(prepared(spark, root))


def rule_flag_agreement(spark: SparkSession, root: str) -> DataFrame:
    c = clean(spark, root)
    return FE.rule_flag_agreement(FE.failure_rule_flags(FE.prepare_features(c)), c)


def segment_interactions(spark: SparkSession, root: str) -> DataFrame:
    return FE.segment_interactions(prepared(spark, root))


def hot_machine_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.hot_machine_profile(clean(spark, root))


def approx_impute_medians(spark: SparkSession, root: str) -> DataFrame:
    """Fill values from mergeable quantile summaries (rank error 0.001 * n), one pass."""
    return FE.approx_medians(FE.derive_features(clean(spark, root)), S.CONTINUOUS_FEATURES, 0.001) \
        .select("feature", "non_null", F.col("q").alias("fill_value"))
