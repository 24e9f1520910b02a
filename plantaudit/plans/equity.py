"""Named queries on segment equity of the saved ensemble's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit.operators import equity as E
from plantaudit.plans.common import labels, scored


def score_with_forest(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability and predicted class of every prepared reading."""
    return scored(spark, root).select("reading_id", "machine_type", "failure", "failure_prob",
                                      "no_failure_prob", "prediction")


def confusion_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_by_segment(scored(spark, root))


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.segment_metrics(confusion_by_segment(spark, root))


def segment_representation(spark: SparkSession, root: str) -> DataFrame:
    # Scoring does not change row counts, so the shares come from prepared rows.
    p = labels(spark, root)
    s = p.groupBy("machine_type").agg(F.count(F.lit(1)).alias("rows"))
    total = s.agg(F.sum("rows").alias("total"))
    return E.segment_representation(s.where(F.col("machine_type").isNotNull()), total)


def segment_bias(spark: SparkSession, root: str) -> DataFrame:
    return E.segment_bias(segment_metrics(spark, root))


def fnr_disparity(spark: SparkSession, root: str) -> DataFrame:
    return E.fnr_disparity(segment_metrics(spark, root))


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.overall_metrics(scored(spark, root))


def demographic_parity(spark: SparkSession, root: str) -> DataFrame:
    return E.demographic_parity(segment_metrics(spark, root))


def failure_scarcity(spark: SparkSession, root: str) -> DataFrame:
    cm = confusion_by_segment(spark, root)
    return E.failure_scarcity(cm.join(E.segment_metrics(cm), "machine_type"))


def equity_report(spark: SparkSession, root: str) -> DataFrame:
    """The saved ensemble's equity audit in one row: overall figures, each machine type's, and the verdict."""
    return E.equity_report(scored(spark, root))


def equity_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    return E.equity_by_site_month(scored(spark, root))


def equity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Miss rates and false alarms of the whole fleet, per site, month and machine type, and of all their combinations."""
    return E.equity_rollup(scored(spark, root))


def fnr_disparity_by_site(spark: SparkSession, root: str) -> DataFrame:
    """The FNR disparity verdict per site and UTC calendar month.

    A plant whose machine types are missed at very different rates is flagged
    even when the fleet-wide figures look balanced. Confusion counts are one
    hash aggregate keyed by (site, month, machine_type); the verdict is a
    second, small aggregate over those rows.
    """
    s = scored(spark, root).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    keys = ["site", "month"]
    metrics = E.segment_metrics(E.confusion_by_segment(s, "machine_type", by=keys), "machine_type", by=keys)
    return E.fnr_disparity(metrics, "machine_type", by=keys)


def machine_miss_ranking(spark: SparkSession, root: str) -> DataFrame:
    return E.machine_miss_ranking(scored(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    s = scored(spark, root)
    c = s.agg(*E.confusion_counts())
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(p * r * 2, p + r), F.lit(0.0))

    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    rows = c.select(F.explode(F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), div(tp + tn, n).alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), div(p0 * s0 + p1 * s1, n).alias("precision"),
                 div(r0 * s0 + r1 * s1, n).alias("recall"), div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
                 n.alias("support")),
    )).alias("r"))
    return rows.select("r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long"))
