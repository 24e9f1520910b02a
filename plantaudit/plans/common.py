"""Shared building blocks of the named queries: curated, prepared and scored readings.

Every query takes ``(spark, root)`` where ``root`` is a folder of parquet
tables, and returns a lazy DataFrame. The only eager steps are model-sized:
compiling the saved forest and computing the ten imputation fill values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantaudit.operators import forest as FO
from plantaudit.operators.features import derive_features, fill_values, prepare_features
from plantaudit.operators.ingest import delivered_readings, drop_copies, load_clean_readings
from plantaudit.sources import store
from plantaudit.sources.tables import read_forest_nodes, table_path

_FORESTS: dict[tuple[str, int], FO.CompiledForest] = {}

# What the prepared features and the columns beside them are made from.
_FEATURE_SOURCES = ["machine_id", "machine_type", "site", "ts", "air_temp_k", "process_temp_k", "speed_rpm",
                    "torque_nm", "tool_wear_min", "failure"]


def clean(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return load_clean_readings(spark, root, columns)


def labels(spark: SparkSession, root: str) -> DataFrame:
    """reading_id, machine_type and failure of every clean reading: all that splits, weights and shares need."""
    return clean(spark, root, ["machine_type", "failure"])


def fills(spark: SparkSession, root: str) -> dict[str, float]:
    """What the prepared features have in place of missing values, from the whole curated readings table."""
    # Redelivered copies hardly move a median, so its neighbourhood is found without removing them.
    delivered = delivered_readings(spark.read.parquet(table_path(root, "readings")), _FEATURE_SOURCES)
    return fill_values(derive_features(drop_copies(delivered)), rough=derive_features(delivered))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    return prepare_features(clean(spark, root, _FEATURE_SOURCES), fills(spark, root))


def saved_forest(spark: SparkSession, root: str) -> FO.CompiledForest:
    """The saved ensemble, compiled once per process for each version of its table."""
    path = table_path(root, "forest_nodes")
    key = path, store.modified(spark, path)
    if key not in _FORESTS:
        _FORESTS[key] = FO.compile_forest(FO.load_nodes(read_forest_nodes(spark, root)))
    return _FORESTS[key]


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Prepared readings with the saved ensemble's failure_prob, no_failure_prob, prediction."""
    return FO.score(prepared(spark, root), saved_forest(spark, root))
