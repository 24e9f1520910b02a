"""The scoring streams fill missing values as the batch queries do."""

from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.plans import streams


def test_a_copy_received_later_counts_once_in_the_fill_values(spark, tmp_path, monkeypatch):
    torques = [10.0, 20.0, 30.0]
    rows = [{"reading_id": i, "machine_type": "L", "torque_nm": t, "received": r}
            for i, t in enumerate(torques) for r in range(4 if t == 30.0 else 1)]
    data = spark.createDataFrame(rows, "reading_id bigint, machine_type string, torque_nm double, received int")
    known = data.withColumn("received_at", data["received"].cast("timestamp")).drop("received")
    known.select(*[known[f.name] if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in S.READINGS.fields]).write.parquet(str(tmp_path / "readings.parquet"))
    given = []
    nothing = spark.createDataFrame([], "reading_id bigint, machine_id bigint, site string, ts timestamp, received_at timestamp, failure_prob double")
    monkeypatch.setattr(streams, "saved_forest", lambda *_: None)
    monkeypatch.setattr(streams.ST, "score_stream", lambda spark, table, out, fills, *_, **__: given.append(fills) or nothing)
    streams.stream_alert_feed(spark, str(tmp_path))
    assert given[0]["torque_nm"] == 20.0
