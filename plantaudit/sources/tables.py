"""Readers for the audit's input tables.

Every reader binds columns **by name** and casts them to the declared type, so a
source whose columns arrive in another order, or with extra columns, still loads
correctly. Parquet scans stay lazy, so Catalyst pushes filters and column
pruning down to the files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantaudit import schema as S


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def bind_by_name(df: DataFrame, declared: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Cast the declared columns that exist to their declared types; keep the rest."""
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields if f.name in present]
    if keep_extra:
        declared_names = {f.name for f in declared.fields}
        cols += [F.col(c) for c in df.columns if c not in declared_names]
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  keep_extra: bool = False) -> DataFrame:
    """Read parquet and bind it to a declared schema; absent declared columns become NULL."""
    df = spark.read.parquet(path)
    present = set(df.columns)
    cols = []
    for f in declared.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if keep_extra:
        names = {f.name for f in declared.fields}
        cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings source exactly as delivered (columns as stored, bound later by name)."""
    return spark.read.parquet(table_path(root, "readings"))


def read_forest_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "forest_nodes"), S.FOREST_NODES)


def read_run_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "run_documents"), S.RUN_DOCUMENTS)


def read_oversight_source(spark: SparkSession, root: str) -> DataFrame:
    """The oversight log; an absent or unreadable source gives an empty frame, not an error."""
    path = table_path(root, "oversight_log")
    try:
        return read_declared(spark, path, S.OVERSIGHT_LOG)
    except AnalysisException:
        return spark.createDataFrame([], S.OVERSIGHT_LOG)
