"""Model features: type encoding, physical derivations, imputation, rule flags, interactions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.functions.columns import col
from plantaudit.operators.ordered import exact_medians


def type_code_documented(machine_type: str | Column = "machine_type",
                         order: list[str] | None = None) -> Column:
    """Code by the documented order (L 0, M 1, H 2); other values and NULL give NULL."""
    order = order or S.TYPE_ORDER
    expr = F.when(F.lit(False), F.lit(None))
    for i, v in enumerate(order):
        expr = expr.when(col(machine_type) == v, F.lit(i))
    return expr.otherwise(F.lit(None)).cast("int")


def encode_machine_type(clean: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Code dictionary both ways: documented order and sorted (code-point) order.

    The dictionary has one row per distinct type, so ranking it in a single
    window partition is cheap; the heavy part is the count, a partial hash
    aggregate.
    """
    counts = clean.where(F.col("machine_type").isNotNull()).groupBy("machine_type") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.orderBy(F.col("machine_type").cast("binary"))
    return counts.select(
        "machine_type",
        type_code_documented("machine_type", order).alias("code_documented"),
        (F.dense_rank().over(w) - 1).cast("int").alias("code_sorted"),
        "row_count",
    )


def temp_diff(process: str | Column = "process_temp_k", air: str | Column = "air_temp_k") -> Column:
    return col(process) - col(air)


def power_w(torque: str | Column = "torque_nm", rpm: str | Column = "speed_rpm") -> Column:
    """Mechanical power in watts, evaluated left to right: torque * rpm * 2 * pi / 60."""
    return col(torque) * col(rpm) * F.lit(2) * F.lit(math.pi) / F.lit(60)


def wear_torque(wear: str | Column = "tool_wear_min", torque: str | Column = "torque_nm") -> Column:
    return col(wear) * col(torque)


def osf_limit(machine_type: str | Column = "machine_type", limits: dict[str, int] | None = None) -> Column:
    limits = limits or S.OSF_LIMITS
    expr = F.when(F.lit(False), F.lit(None))
    for k, v in limits.items():
        expr = expr.when(col(machine_type) == k, F.lit(v))
    return expr.otherwise(F.lit(None)).cast("double")


def osf_risk(strain: str | Column = "wear_torque", limit: Column | None = None) -> Column:
    """strain / limit; 0 when either is NULL or the limit is 0."""
    limit = osf_limit() if limit is None else limit
    return F.coalesce(F.try_divide(col(strain), limit), F.lit(0.0))


def derive_features(clean: DataFrame) -> DataFrame:
    """Add the ten model features from raw values, before imputation."""
    return (
        clean.withColumn("type_code", type_code_documented())
        .withColumn("temp_diff", temp_diff())
        .withColumn("power_w", power_w())
        .withColumn("wear_torque", wear_torque())
        .withColumn("osf_risk", osf_risk())
    )


def fill_values(derived: DataFrame, cols: list[str] | None = None, exact: bool = True,
                relative_error: float = 0.001, rough: DataFrame | None = None) -> dict[str, float]:
    """Fill value of each continuous feature, and the type_code mode.

    ``exact`` uses exact medians, found among the values close to them; ``rough`` may give cheaper rows to
    find the neighbourhood, see ``exact_medians``. Otherwise mergeable approximate quantiles with the given
    rank error are used. Only these ten numbers reach the driver.
    """
    cols = cols or S.CONTINUOUS_FEATURES
    if exact:
        found, counts = exact_medians(derived, cols, rough, whole="type_code")
        top = counts.where("feature = 'type_code'").orderBy(F.desc("n"), "value").first()
        mode = int(top["value"]) if top else 0
    else:
        found = {r["feature"]: r["q"] for r in approx_medians(derived, cols, relative_error).collect()}
        mode = type_code_mode(derived)
    fills = {c: float(found[c]) if found.get(c) is not None else 0.0 for c in cols}
    fills["type_code"] = mode
    return fills


def approx_medians(derived: DataFrame, cols: list[str] | None = None,
                   relative_error: float = 0.001) -> DataFrame:
    """(feature, non_null, fill_value) from mergeable quantile summaries.

    ``percentile_approx`` returns an actual value of the column whose rank is
    within ``relative_error * n`` of the requested rank; all nine summaries are
    built in one pass with partial aggregation.
    """
    cols = cols or S.CONTINUOUS_FEATURES
    acc = int(math.ceil(1.0 / relative_error))
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(f"m_{c}"))
    wide = derived.agg(*aggs)
    return wide.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("non_null"),
                     F.coalesce(F.col(f"m_{c}"), F.lit(0.0)).alias("q"))
            for c in cols
        ])).alias("r")
    ).select("r.feature", "r.non_null", "r.q")


def type_code_mode(derived: DataFrame) -> int:
    """Most frequent non-null type_code, smallest on ties, 0 when there is none."""
    row = derived.where(F.col("type_code").isNotNull()).groupBy("type_code").count() \
        .orderBy(F.desc("count"), F.asc("type_code")).first()
    return int(row["type_code"]) if row else 0


def impute(derived: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULL features by their fill values; speed and wear become doubles."""
    out = derived
    for c in S.CONTINUOUS_FEATURES:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(fills.get(c, 0.0)))))
    return out.withColumn("type_code", F.coalesce(F.col("type_code"), F.lit(int(fills.get("type_code", 0)))))


PREPARED_COLUMNS = ["reading_id", "machine_id", "machine_type", "site", "ts", *S.FEATURES, "failure"]


def prepare_features(clean: DataFrame, fills: dict[str, float] | None = None,
                     fit_on: DataFrame | None = None) -> DataFrame:
    """The ten model features, imputed, with the label and identifying columns.

    Features are derived from raw values before imputation, so a missing torque
    gives osf_risk 0 but the median power. Fill values come from ``fills`` when
    given, else from ``fit_on`` (default: all clean rows).
    """
    derived = derive_features(clean)
    if fills is None:
        fills = fill_values(derive_features(fit_on) if fit_on is not None else derived)
    return impute(derived, fills).select(*PREPARED_COLUMNS)


def failure_rule_flags(prepared: DataFrame) -> DataFrame:
    """The documented physical failure rules, with strict comparisons."""
    hdf = (F.col("temp_diff") < 8.6) & (F.col("speed_rpm") < 1380)
    pwf = (F.col("power_w") < 3500) | (F.col("power_w") > 9000)
    osf = F.col("osf_risk") > 1
    return prepared.select(
        "reading_id", hdf.alias("hdf_rule"), pwf.alias("pwf_rule"), osf.alias("osf_rule"),
        (hdf | pwf | osf).alias("any_rule"),
    )


def rule_flag_agreement(flags: DataFrame, clean: DataFrame) -> DataFrame:
    """Documented rules against recorded mode flags, per mode and machine type.

    The join is on reading_id between two frames of the same cardinality; it
    shuffles both sides once by reading_id. Counting happens in one hash
    aggregate after unpivoting the three modes.
    """
    j = flags.join(clean.select("reading_id", "machine_type", "hdf", "pwf", "osf"), "reading_id")
    long = j.select(
        "machine_type",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("mode"), F.col(f"{m}_rule").alias("rule"), (F.col(m) == 1).alias("flag"))
            for m in ["hdf", "pwf", "osf"]
        ])).alias("r"),
    ).select("r.mode", "machine_type", "r.rule", "r.flag")
    agg = long.groupBy("mode", "machine_type").agg(
        F.count_if(F.col("rule") & F.col("flag")).alias("both"),
        F.count_if(F.col("rule") & ~F.col("flag")).alias("rule_only"),
        F.count_if(~F.col("rule") & F.col("flag")).alias("flag_only"),
        F.count_if(~F.col("rule") & ~F.col("flag")).alias("neither"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "mode", "machine_type", "both", "rule_only", "flag_only", "neither",
        ((F.col("both") + F.col("neither")) / F.col("_rows")).alias("agreement"),
    )


def segment_interactions(prepared: DataFrame, value: str = "H") -> DataFrame:
    """Indicator of one machine type and its products with five stress features."""
    is_h = F.when(F.col("machine_type") == value, F.lit(1.0)).otherwise(F.lit(0.0))
    return prepared.select(
        "reading_id",
        is_h.alias("is_type_h"),
        (is_h * F.col("torque_nm")).alias("h_torque"),
        (is_h * F.col("power_w")).alias("h_power"),
        (is_h * F.col("wear_torque")).alias("h_strain"),
        (is_h * F.col("speed_rpm")).alias("h_speed"),
        (is_h * F.col("temp_diff")).alias("h_temp_diff"),
    )
