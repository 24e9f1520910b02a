"""Jobs that write tables, streams over several files, and stored documents, on small inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantaudit.operators import documents as DO
from plantaudit.plans import  quality, streams
from plantaudit.streaming import readings as ST


@pytest.fixture(scope="module")
def small(spark, data_dir, tmp_path_factory):
    """The smallest tables, with readings as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "readings.parquet":
            os.symlink(os.path.join(source, name), root / name)
    spark.read.parquet(os.path.join(source, "readings.parquet")).repartition(3).write.parquet(
        str(root / "readings.parquet"))
    return str(root)


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_of_files_and_restart(spark, small, tmp_path):
    out = str(tmp_path)
    first = streams.stream_ingest_readings(spark, small, out)
    batch = quality.ingest_readings(spark, small, str(tmp_path / "batch"))
    assert first.count() == batch.count() == batch.select("reading_id").distinct().count() > 4000
    assert streams.stream_ingest_readings(spark, small, out).count() == batch.count()


def test_streamed_backlog_makes_few_files(spark, small, tmp_path):
    days = streams.stream_ingest_readings(spark, small, str(tmp_path)).selectExpr("count(distinct date(ts))").first()[0]
    files = list(tmp_path.glob("curated/*/*.parquet"))
    assert len(files) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_alert_stream_without_alerts(spark, small, tmp_path):
    class Never:
        """A model stands in whose scores are never alerts."""

    original = ST.FO.score
    ST.FO.score = lambda df, _: df.select("*", F.lit(0.0).alias("failure_prob"), F.lit(1.0).alias("no_failure_prob"),
                                          F.lit(0).alias("prediction"))
    try:
        fills = dict.fromkeys(["air_temp_k", "process_temp_k", "speed_rpm", "torque_nm", "tool_wear_min", "type_code",
                               "temp_diff", "power_w", "wear_torque", "osf_risk"], 0.0)
        out = ST.score_stream(spark, os.path.join(small, "readings.parquet"), str(tmp_path), fills, Never(), True)
        assert out.count() == 0 and "failure_prob" in out.columns
    finally:
        ST.FO.score = original


def test_only_needed_columns_are_read(spark, small):
    plan = quality.class_distribution(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "reading_id" in plan and "torque_nm" not in plan and "product_id" not in plan


def test_validity_of_stored_documents(spark):
    # Made-up bodies, most of them deliberately broken.
    cases = [("model_metrics", '{"accuracy": Infinity}', True), ("model_metrics", '{"a":1} trailing', False),
             ("model_metrics", '{"a":1}{"b":2}', False), ("model_metrics", '{"a":1},{"b":2}', False),
             ("model_metrics", "{'a':1}", False), ("model_metrics", "[1]", False), ("model_metrics", None, False),
             ("drift_report", 'feature,note\ntorque,"a, b"', True), ("drift_report", "feature,note\ntorque,a,b", False)]
    docs = spark.createDataFrame([(i, i, k, dt.datetime(2026, 1, 1), b) for i, (k, b, _) in enumerate(cases)],
                                 "doc_id long, run_id long, kind string, written_at timestamp, body string")
    current = DO.current_documents(docs)
    assert {r.run_id: r.valid for r in current.collect()} == {i: ok for i, (_, _, ok) in enumerate(cases)}
    assert [r.fields["note"] for r in DO.drift_rows(current).collect()] == ["a, b"]
