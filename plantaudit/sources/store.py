"""Result and model storage keyed by run_id.

Result tables live under ``<root>/<name>/`` partitioned by ``run_id``. Writing
a run uses dynamic partition overwrite, so a rerun replaces only that run's
partition through Spark's commit protocol and other runs are untouched. A
model version is never overwritten: saving under an existing run_id fails.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def modified(spark: SparkSession, path: str) -> int:
    """When a file, or a folder's list of files, last changed."""
    fs, p = _hadoop_fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def run_path(root: str, name: str, run_id: int) -> str:
    return os.path.join(root, name, f"run_id={int(run_id)}")


def write_run_table(df: DataFrame, root: str, name: str, run_id: int, fmt: str = "parquet") -> str:
    """Write one run's result table, replacing only that run's earlier partition."""
    out = df.withColumn("run_id", F.lit(int(run_id)).cast("long"))
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
    path = os.path.join(root, name)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    return run_path(root, name, run_id)


def read_run_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = os.path.join(root, name)
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def save_model_nodes(nodes: DataFrame, root: str, run_id: int, fills: dict[str, float] | None = None) -> str:
    """Save a model under run_id: its node table and, if given, the fill values of its features.

    An existing version is never overwritten.
    """
    path = run_path(root, "models", run_id)
    if exists(nodes.sparkSession, path):
        raise FileExistsError(f"model version {run_id} already exists at {path}")
    if fills is not None:
        values = nodes.sparkSession.createDataFrame([(f, float(v)) for f, v in fills.items()], "feature string, fill_value double")
        values.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "fill_values"))
    nodes.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "nodes"))
    return path


def load_model_nodes(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    return spark.read.parquet(os.path.join(run_path(root, "models", run_id), "nodes"))


def load_fill_values(spark: SparkSession, root: str, run_id: int) -> dict[str, float]:
    """The fill value of each feature, as saved with the model."""
    rows = spark.read.parquet(os.path.join(run_path(root, "models", run_id), "fill_values")).collect()
    return {r["feature"]: r["fill_value"] for r in rows}


def model_versions(spark: SparkSession, root: str) -> list[int]:
    base = os.path.join(root, "models")
    if not exists(spark, base):
        return []
    fs, p = _hadoop_fs(spark, base)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("run_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)
