"""Result folders of audit runs: ``<folder>/<run_id>/`` with one file per kind of result, some missing, empty or cut off."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit.operators.documents import body_valid
from plantaudit.session import cut_lineage
from plantaudit.sources import store

FILE_NAMES = {
    "model_metrics": "model_metrics.json",
    "fairness_report": "fairness_report.json",
    "drift_report": "drift_report.csv",
    "lime_meta": "lime_meta.json",
    "shap_meta": "shap_meta.json",
}


def read_result_folders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run folder and kind: run_id, kind, file_name, state, size_bytes, written_at, body.

    ``state`` is missing, empty (no bytes), ok (readable by the report), or broken. Files of other names, and folders
    not named by a number, are passed over; a folder with other files only counts as a run without results. ``written_at`` is null for empty files.
    Bytes that are no UTF-8 make a file broken; its body then holds replacement characters.
    """
    def place(files: DataFrame) -> DataFrame:
        parts = F.split("path", "/")
        return files.withColumns({"run_id": F.element_at(parts, -2).try_cast("long"), "file_name": F.element_at(parts, -1)}) \
            .where("run_id is not null")

    source = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # A scan skips files without content, so these are known from Spark's list of files alone.
    listed = place(spark.createDataFrame([(p,) for p in source.load(folder).inputFiles()], "path string")).select("run_id", "file_name")
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("file_name")) for k, n in FILE_NAMES.items()]))
    expected = listed.select("run_id").distinct().select("run_id", kinds.alias("f")).select("run_id", "f.*")
    raw = F.col("content").cast("string")
    read = place(source.option("pathGlobFilter", "{" + ",".join(FILE_NAMES.values()) + "}").load(folder)).select(
        "run_id", "file_name", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("written_at"),
        F.make_valid_utf8(raw).alias("body"), F.is_valid_utf8(raw).alias("utf8"))
    key = ["run_id", "file_name"]
    files = expected.join(listed.withColumn("given", F.lit(True)), key, "left").join(read, key, "left")
    state = F.when(F.col("given").isNull(), "missing").when(F.col("size_bytes").isNull(), "empty").when(
        F.col("utf8") & body_valid(F.col("kind"), F.col("body")), "ok").otherwise("broken")
    size = F.when(F.col("given"), F.coalesce("size_bytes", F.lit(0)))
    return files.select("run_id", "kind", "file_name", state.alias("state"), size.alias("size_bytes"), "written_at", "body")


def import_result_folders(spark: SparkSession, folder: str, history: str) -> DataFrame:
    """Take result folders into the run history, where reports find them as they find the results of audits.

    Under ``history``, ``documents`` gets the files and ``file_problems`` the missing, empty and broken ones, both by
    run_id. Importing a folder again replaces what it gave before. Returns the rows of ``read_result_folders``.
    """
    found = cut_lineage(read_result_folders(spark, folder))
    tables = {
        "documents": found.where("state != 'missing'").select(F.lit(None).cast("long").alias("doc_id"), "kind", "written_at", "body", "run_id"),
        "file_problems": found.where("state != 'ok'").select("kind", "file_name", "state", "size_bytes", "run_id"),
    }
    for name, rows in tables.items():
        rows.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id").parquet(os.path.join(history, name))
    return found


def problems(spark: SparkSession, history: str) -> DataFrame:
    """The files that the last import of each run missed or couldn't read."""
    return store.read_run_table(spark, history, "file_problems")
