"""Segment equity: confusion counts, error rates and bias triggers per segment.

Everything derives from four counts per segment (tp, fp, fn, tn), computed in
one hash aggregate with map-side partial aggregation: the shuffle carries one
row per (partition, segment), however many readings there are, and a hot
segment costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.functions.columns import band, safe_div, type_position
from plantaudit.session import cut_lineage


def confusion_counts(label: str = "failure", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def confusion_by_segment(scored: DataFrame, segment: str = "machine_type", by: list[str] | None = None,
                         label: str = "failure", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and rows per non-null segment (and optional extra keys)."""
    keys = (by or []) + [segment]
    return scored.where(F.col(segment).isNotNull()).groupBy(*keys).agg(*confusion_counts(label, prediction)) \
        .select(*keys, "rows", "tp", "fp", "fn", "tn")


def rates(prefix: str = "") -> dict[str, Column]:
    tp, fp, fn, tn, rows = (F.col(prefix + c) for c in ("tp", "fp", "fn", "tn", "rows"))
    return {
        "accuracy": safe_div(tp + tn, rows),
        "precision": safe_div(tp, tp + fp),
        "recall": safe_div(tp, tp + fn),
        "f1_score": safe_div(tp * 2, tp * 2 + fp + fn),
        "actual_failure_rate": safe_div(tp + fn, rows),
        "predicted_failure_rate": safe_div(tp + fp, rows),
        "false_positive_rate": safe_div(fp, fp + tn),
        "false_negative_rate": safe_div(fn, fn + tp),
    }


def segment_metrics(cm: DataFrame, segment: str = "machine_type", by: list[str] | None = None) -> DataFrame:
    keys = (by or []) + [segment]
    r = rates()
    return cm.select(*keys, *[v.alias(k) for k, v in r.items()], F.col("rows").alias("sample_size"))


def segment_representation(cm: DataFrame, total_rows: DataFrame, segment: str = "machine_type",
                           expected: dict[str, float] | None = None) -> DataFrame:
    """Share of all scored rows per segment against the expected shares.

    ``total_rows`` is a one-row frame with column ``total`` (it counts rows with
    a NULL segment too); the join against it is a broadcast of one row.
    """
    expected = expected or S.EXPECTED_SHARES
    exp = F.when(F.lit(False), F.lit(None))
    for k, v in expected.items():
        exp = exp.when(F.col(segment) == k, F.lit(float(v)))
    exp = exp.otherwise(F.lit(None)).cast("double")
    j = cm.crossJoin(F.broadcast(total_rows.select("total")))
    actual = safe_div(F.col("rows"), F.col("total"))
    return j.select(segment, actual.alias("actual_proportion"), exp.alias("expected_proportion"),
                    (actual - exp).alias("difference"))


def segment_bias(metrics: DataFrame, segment: str = "machine_type", rate_gap: float = 0.1,
                 error_gap: float = 0.15) -> DataFrame:
    bias = F.abs(F.col("actual_failure_rate") - F.col("predicted_failure_rate"))
    r_flag = bias > rate_gap
    e_flag = F.abs(F.col("false_positive_rate") - F.col("false_negative_rate")) > error_gap
    return metrics.select(segment, bias.alias("bias_score"), r_flag.alias("rate_gap_flag"),
                          e_flag.alias("error_balance_flag"), (r_flag | e_flag).alias("biased"))


def _ordered_types(segment: str) -> list[Column]:
    """Sort keys: L, M, H first, then other types in code-point order."""
    pos = type_position(segment)
    return [F.coalesce(pos, F.lit(1 << 20)), F.col(segment).cast("binary")]


def fnr_disparity(metrics: DataFrame, segment: str = "machine_type", by: list[str] | None = None,
                  max_difference: float = 0.05, max_ratio: float = 2.0, max_fnr: float = 0.08) -> DataFrame:
    """Min, max, gap and ratio of FNR across segments, the three triggers, worst segment.

    One row per ``by`` group with at least two segments. The ratio is +inf
    whenever the minimum is 0, so a model that misses nothing anywhere is still
    flagged by ratio; each trigger is reported on its own.
    """
    by = by or []
    fnr = F.col("false_negative_rate")
    pos = F.coalesce(type_position(segment), F.lit(1 << 20))
    agg = metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_segments"),
        F.min(fnr).alias("min_fnr"),
        F.max(fnr).alias("max_fnr"),
        F.min_by(F.col(segment), F.struct(-fnr, pos, F.col(segment).cast("binary"))).alias("worst_type"),
        F.map_from_entries(F.collect_list(F.struct(F.col(segment), fnr))).alias("fnr_by_type"),
    ).where(F.col("_segments") >= 2)
    diff = F.col("max_fnr") - F.col("min_fnr")
    ratio = F.when(F.col("min_fnr") == 0, F.lit(float("inf"))).otherwise(F.col("max_fnr") / F.col("min_fnr"))
    by_d, by_r, by_m = diff > max_difference, ratio > max_ratio, F.col("max_fnr") > max_fnr
    return agg.select(
        *by, "min_fnr", "max_fnr", diff.alias("fnr_difference"), ratio.alias("fnr_ratio"),
        by_d.alias("by_difference"), by_r.alias("by_ratio"), by_m.alias("by_max"),
        (by_d | by_r | by_m).alias("bias_detected_due_to_fnr"), "worst_type", "fnr_by_type",
    )


def overall_metrics(scored: DataFrame, by: list[str] | None = None, label: str = "failure",
                    prediction: str = "prediction") -> DataFrame:
    """Counts and accuracy, precision, recall, F1 over all rows (NULL segments included)."""
    by = by or []
    cm = scored.groupBy(*by).agg(*confusion_counts(label, prediction))
    r = rates()
    return cm.select(*by, "tp", "fp", "fn", "tn", r["accuracy"].alias("accuracy"),
                     r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1_score"].alias("f1"))


def demographic_parity(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    pfr = F.col("predicted_failure_rate")
    agg = metrics.groupBy(*by).agg(F.count(F.lit(1)).alias("segments"), F.max(pfr).alias("_mx"),
                                   F.min(pfr).alias("_mn"))
    parity = F.when(F.col("segments") >= 2, F.col("_mx") - F.col("_mn")).otherwise(F.lit(0.0))
    return agg.select(*by, F.col("segments").cast("long"), parity.alias("parity"), band(parity).alias("band"))


def failure_scarcity(metrics_with_counts: DataFrame, segment: str = "machine_type",
                     focus: str = "H", versus: str = "L") -> DataFrame:
    """Failure examples of two segments, their ratio, and whether ``focus`` has the worst FNR.

    Input: confusion counts joined with segment metrics (one row per segment).
    """
    fails = F.col("tp") + F.col("fn")
    fnr = F.col("false_negative_rate")
    agg = metrics_with_counts.agg(
        F.coalesce(F.sum(F.when(F.col(segment) == focus, fails)), F.lit(0)).cast("long").alias("focus_failures"),
        F.coalesce(F.sum(F.when(F.col(segment) == versus, fails)), F.lit(0)).cast("long").alias("versus_failures"),
        F.max(fnr).alias("_max_fnr"),
        F.max(F.when(F.col(segment) == focus, fnr)).alias("_focus_fnr"),
        F.count_if(F.col(segment) == focus).alias("_focus_present"),
    )
    return agg.select(
        "focus_failures", "versus_failures",
        F.try_divide(F.col("versus_failures").cast("double"), F.col("focus_failures").cast("double"))
        .alias("ratio"),
        ((F.col("_focus_present") > 0) & (F.col("_focus_fnr") == F.col("_max_fnr"))).alias("focus_worst_fnr"),
    )


def equity_report(scored: DataFrame) -> DataFrame:
    """One row with the whole equity audit of a scored table.

    Columns: bias_detected, overall_accuracy, overall_precision, overall_recall, overall_f1,
    demographic_parity, by_type (rates, shares and bias score of each machine type) and fnr_analysis
    (null unless miss rates differ too much). An empty table gives no row. The rows are counted once per machine type; everything
    else comes from these counts.
    """
    every = cut_lineage(scored.groupBy("machine_type").agg(*confusion_counts()))
    cm = every.where(F.col("machine_type").isNotNull())
    metrics = segment_metrics(cm)
    rep = segment_representation(cm, every.agg(F.sum("rows").alias("total")))
    bias = segment_bias(metrics).select("machine_type", "bias_score", "biased")
    by_type = metrics.join(rep, "machine_type").join(bias, "machine_type").agg(
        F.map_from_entries(F.collect_list(F.struct("machine_type", F.struct(
            "accuracy", "precision", "recall", "f1_score", "actual_failure_rate", "predicted_failure_rate",
            "false_positive_rate", "false_negative_rate", "sample_size", "expected_proportion",
            "actual_proportion", "bias_score")))).alias("by_type"),
        F.coalesce(F.bool_or("biased"), F.lit(False)).alias("_biased"))
    fnr = fnr_disparity(metrics).where("bias_detected_due_to_fnr").select(F.struct(
        "min_fnr", "max_fnr", "fnr_difference", "fnr_ratio", "fnr_by_type", "bias_detected_due_to_fnr",
        F.concat(F.lit("Highest miss rate in type "), F.col("worst_type")).alias("warning")).alias("fnr_analysis"))
    r = rates()
    overall = every.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "tp", "fp", "fn", "tn")]).where("rows > 0").select(
        r["accuracy"].alias("overall_accuracy"), r["precision"].alias("overall_precision"),
        r["recall"].alias("overall_recall"), r["f1_score"].alias("overall_f1"))
    parity = demographic_parity(metrics).select(F.col("parity").alias("demographic_parity"))
    return overall.crossJoin(parity).crossJoin(by_type).join(fnr, F.lit(True), "left").select(
        (F.col("_biased") | F.col("fnr_analysis").isNotNull()).alias("bias_detected"),
        *overall.columns, "demographic_parity", "by_type", "fnr_analysis")


def equity_by_site_month(scored: DataFrame) -> DataFrame:
    """Confusion counts and key rates per (site, UTC calendar month, machine type)."""
    with_month = scored.withColumn("month", F.trunc(F.to_date("ts"), "month"))
    cm = confusion_by_segment(with_month, "machine_type", by=["site", "month"])
    r = rates()
    return cm.select("site", "month", "machine_type", "rows", "tp", "fp", "fn", "tn",
                     r["false_negative_rate"].alias("false_negative_rate"),
                     r["false_positive_rate"].alias("false_positive_rate"),
                     r["predicted_failure_rate"].alias("predicted_failure_rate"))


def equity_rollup(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Confusion counts and key rates for every subset of ``by``, the empty one included; one pass over the readings.

    ``by`` is site, month (of the UTC time ``ts``) and machine_type unless given. A column that a row doesn't group by
    is null. Readings with a null machine type only count where machine types aren't told apart. An empty table gives
    no rows. Readings are counted at the finest level; the other levels add up these counts.
    """
    by = by or ["site", "month", "machine_type"]
    finest = scored.withColumn("month", F.trunc(F.to_date("ts"), "month")).groupBy(*by).agg(*confusion_counts())
    levels = finest.cube(*by).agg(*[F.sum(c).alias(c) for c in ("rows", "tp", "fp", "fn", "tn")],
                                  *([F.grouping("machine_type").alias("_all_types")] if "machine_type" in by else []))
    if "machine_type" in by:
        levels = levels.where((F.col("_all_types") == 1) | F.col("machine_type").isNotNull())
    r = rates()
    return levels.select(*by, "rows", "tp", "fp", "fn", "tn", *[
        r[c].alias(c) for c in ("false_negative_rate", "false_positive_rate", "predicted_failure_rate")])


def machine_miss_ranking(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k machines with the most missed failures.

    Per-machine counts come from a partial aggregate (a hot machine collapses
    map-side). The top-k over the per-machine table plans as
    TakeOrderedAndProject: each task keeps k rows, the final merge sees
    tasks x k rows.
    """
    y, p = F.col("failure"), F.col("prediction")
    per = scored.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("failures"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    top = per.orderBy(F.desc("fn"), F.desc("failures"), F.asc("machine_id")).limit(k)
    w = Window.orderBy(F.desc("fn"), F.desc("failures"), F.asc("machine_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "machine_id", "rows", "failures", "fn",
        safe_div(F.col("fn"), F.col("failures")).alias("false_negative_rate"),
    )
