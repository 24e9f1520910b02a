"""Merged deliveries and streamed readings keep each reading once, also those without a time."""

import pytest
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators.ingest import clean_readings
from plantaudit.plans.jobs import merge_deliveries
from plantaudit.streaming.readings import ingest_stream


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    """A few readings; some lose their times, and a third is delivered twice."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet").where("reading_id % 12 = 0 and month(received_at) < 3")
    nothing = F.lit(None).cast("timestamp")
    rows = rows.withColumn("ts", F.when(F.col("reading_id") % 5 > 0, F.col("ts")).otherwise(nothing)).withColumn(
        "received_at", F.when(F.col("reading_id") % 7 > 0, F.col("received_at")).otherwise(nothing))
    return rows.unionByName(rows.where("reading_id % 36 = 0")).cache()


def ids(table):
    return sorted(map(str, table.select(*[f.name for f in S.READINGS.fields]).collect()))


def test_merges_equal_curated_readings(spark, readings, tmp_path):
    expected = ids(clean_readings(readings))
    early = readings.where("received_at is null or month(received_at) = 1")
    merge_deliveries(spark, early, str(tmp_path), dates_per_merge=10)
    for _ in range(2):
        assert ids(merge_deliveries(spark, readings, str(tmp_path), dates_per_merge=20)) == expected


def test_stream_equals_curated_readings_after_a_restart(spark, readings, tmp_path):
    expected, source = ids(clean_readings(readings)), str(tmp_path / "source")
    for _ in range(2):  # the same readings arrive once more before the second start
        readings.coalesce(2).write.mode("append").parquet(source)
        assert ids(ingest_stream(spark, source, str(tmp_path / "out"))) == expected
