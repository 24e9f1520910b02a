"""Data checks and profiles of the curated readings.

Each profile is a single hash aggregate (partial aggregation map-side), then an
unpivot of the one-row or few-row result; none of them shuffles row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.functions.columns import safe_div


def _unpivot_struct(pairs: list[tuple[str, object]], name: str, cols: dict[str, str]):
    """explode(array(struct(name, col...))) helper."""
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias(name), *[F.col(v.format(k=k)).alias(alias) for alias, v in cols.items()])
        for k, _ in pairs
    ]))


def dataset_size_grade(clean: DataFrame, too_small: int = 20, recommended: int = 100) -> DataFrame:
    n = F.col("row_count")
    return clean.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.when(n < too_small, "too_small").when(n < recommended, "below_recommended")
        .otherwise("adequate").alias("grade"),
    )


def null_profile(derived: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Missing count per feature (NaN counts as missing), total and percentage."""
    features = features or S.FEATURES
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f).isNull() | F.isnan(F.col(f).cast("double"))).alias(f"m_{f}") for f in features
    ]
    wide = derived.agg(*aggs)
    total = sum((F.col(f"m_{f}") for f in features), F.lit(0))
    wide = wide.withColumn("_total", total)
    return wide.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("missing_count")) for f in features
        ])).alias("r"), "_total", "_rows",
    ).select(
        "r.feature", "r.missing_count", F.col("_total").cast("long").alias("total_missing"),
        safe_div(F.col("_total") * 100, F.col("_rows") * len(features)).alias("missing_pct"),
    )


def class_distribution(clean: DataFrame, label: str = "failure") -> DataFrame:
    per = clean.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    totals = per.agg(F.sum("row_count").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per.crossJoin(F.broadcast(totals)).select(
        F.col(label).cast("int").alias(label), "row_count",
        (F.col("row_count") / F.col("_n")).alias("share"),
        (F.col("_k") < 2).alias("single_class"),
    )


def failure_mode_totals(clean: DataFrame, modes: list[str] | None = None) -> DataFrame:
    modes = modes or S.FAILURE_MODES
    wide = clean.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(m).alias(f"t_{m}") for m in modes])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(f"t_{m}").alias("total")) for m in modes]))
        .alias("r"), "_rows",
    ).select("r.mode", F.coalesce(F.col("r.total"), F.lit(0)).cast("long").alias("total"),
             safe_div(F.col("r.total"), F.col("_rows")).alias("share"))


def dataset_profile(clean: DataFrame, segment: str = "machine_type", n_features: int = 10) -> DataFrame:
    """Rows per segment (NULL as '(missing)') plus an 'ALL' row; column and feature counts."""
    n_cols = len(clean.columns)
    seg = F.coalesce(F.col(segment), F.lit("(missing)"))
    per = clean.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("row_count"))
    all_row = per.agg(F.lit("ALL").alias("segment"), F.sum("row_count").alias("row_count"))
    both = per.unionByName(all_row)
    total = all_row.select(F.col("row_count").alias("_n"))
    return both.crossJoin(F.broadcast(total)).select(
        "segment", F.col("row_count").cast("long"), safe_div(F.col("row_count"), F.col("_n")).alias("share"),
        F.lit(n_cols).cast("int").alias("column_count"), F.lit(n_features).cast("int").alias("feature_count"),
    )


def split_sizes(split: DataFrame, min_train: int = 10, min_test: int = 5) -> DataFrame:
    agg = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                    F.count_if(F.col("split") == "test").alias("test_rows"),
                    F.count(F.lit(1)).alias("total_rows"))
    status = (F.when((F.col("total_rows") == 0) | (F.col("train_rows") < min_train), "error")
              .when(F.col("test_rows") < min_test, "warning").otherwise("ok"))
    return agg.select("train_rows", "test_rows", "total_rows", status.alias("status"))


def hot_machine_profile(clean: DataFrame) -> DataFrame:
    """Per machine: volume, share, failures, mode totals, mean torque and wear, time span, type.

    The main aggregate is partial map-side, so a machine holding a third of all
    rows still leaves each task with one partial row per machine. The most
    frequent type is found from (machine, type) counts, a second small
    aggregate, and joined back on machine_id.
    """
    per = clean.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("failure").cast("long").alias("failures"),
        *[F.sum(m).cast("long").alias(m) for m in S.FAILURE_MODES],
        F.avg("torque_nm").alias("mean_torque"),
        F.avg("tool_wear_min").alias("mean_wear"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    types = clean.where(F.col("machine_type").isNotNull()).groupBy("machine_id", "machine_type") \
        .agg(F.count(F.lit(1)).alias("_c"))
    top_type = types.groupBy("machine_id").agg(
        F.min_by("machine_type", F.struct(-F.col("_c"), F.col("machine_type").cast("binary"))).alias("machine_type")
    )
    total = per.agg(F.sum("readings").alias("_n"))
    return per.join(top_type, "machine_id", "left").crossJoin(F.broadcast(total)).select(
        "machine_id", "machine_type", "readings", (F.col("readings") / F.col("_n")).alias("share"),
        "failures", *S.FAILURE_MODES, "mean_torque", "mean_wear", "first_ts", "last_ts",
    )
