"""What a classifier's alerts are worth: how long they come before failures, and where to set their threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantaudit.operators.ordered import running_counts
from plantaudit.session import cut_lineage


def alert_lead_times(scored: DataFrame) -> DataFrame:
    """For every failure, the warnings the machine had since its previous failure.

    ``scored`` has reading_id, machine_id, ts, failure and prediction. A warning is an alert (prediction 1) on a
    reading without failure; readings of a machine are ordered by ts, then by reading_id. Returns reading_id,
    machine_id, ts, previous_failure_at, warnings, first_warning_at, lead_hours (from the first warning to the
    failure) and alerted (the failure's own reading raised an alert).

    A machine's history is cut into days, so that a busy machine is spread over many tasks. Each day is scanned
    by itself. What is still open at the end of a day, the last failure and the warnings after it, is then carried
    into the days that follow by a scan over one row per machine and day.
    """
    failed = F.col("failure") == 1
    events = scored.where(failed | (F.col("prediction") == 1)).select(
        "machine_id", F.to_date("ts").alias("day"), "ts", "reading_id", failed.alias("failed"), (F.col("prediction") == 1).alias("alerted"))
    before = Window.partitionBy("machine_id", "day").orderBy("ts", "reading_id").rowsBetween(Window.unboundedPreceding, -1)
    stretches = events.select(
        "*", F.count_if("failed").over(before).alias("nth"), F.max(F.when(F.col("failed"), F.col("ts"))).over(before).alias("previous"))
    # A stretch holds the warnings after one failure of the day and the failure that ends it, if one does.
    stretches = cut_lineage(stretches.groupBy("machine_id", "day", "nth").agg(
        F.count_if(~F.col("failed")).alias("warnings"), F.min(F.when(~F.col("failed"), F.col("ts"))).alias("first_warning_at"),
        F.max(F.when(F.col("failed"), F.struct("reading_id", "ts", "alerted"))).alias("end"), F.max("previous").alias("previous")))

    is_open = F.col("end").isNull()
    days = stretches.groupBy("machine_id", "day").agg(
        F.count_if(~is_open).alias("failures"), F.max("end.ts").alias("last"),
        F.sum(F.when(is_open, F.col("warnings")).otherwise(0)).alias("warnings"), F.min(F.when(is_open, F.col("first_warning_at"))).alias("first"))
    history = Window.partitionBy("machine_id").orderBy("day")
    since = Window.partitionBy("machine_id", "run").orderBy("day")  # the days since one that had a failure, that one included
    days = days.withColumn("run", F.count_if(F.col("failures") > 0).over(history)).select(
        "machine_id", "day", F.last("last", ignorenulls=True).over(history).alias("last"),
        F.sum("warnings").over(since).alias("warnings"), F.min("first").over(since).alias("first"))
    carried = days.select(F.col("machine_id").alias("machine"), F.col("day").alias("of"),
                          *[F.lag(c).over(history).alias(f"open_{c}") for c in ("last", "warnings", "first")])

    found = stretches.where(~is_open).join(
        carried, F.col("machine_id").eqNullSafe(F.col("machine")) & F.col("day").eqNullSafe(F.col("of")))
    first_of_day = F.col("nth") == 0
    found = found.select(
        "end.reading_id", "machine_id", "end.ts",
        F.when(first_of_day, F.col("open_last")).otherwise(F.col("previous")).alias("previous_failure_at"),
        (F.col("warnings") + F.when(first_of_day, F.coalesce("open_warnings", F.lit(0))).otherwise(0)).alias("warnings"),
        F.when(first_of_day, F.least("open_first", "first_warning_at")).otherwise(F.col("first_warning_at")).alias("first_warning_at"),
        "end.alerted")
    hours = (F.unix_micros("ts") - F.unix_micros("first_warning_at")) / 3.6e9
    return found.select("reading_id", "machine_id", "ts", "previous_failure_at", "warnings", "first_warning_at",
                        hours.alias("lead_hours"), "alerted")


def alert_thresholds(scored: DataFrame, by: str = "machine_type", most_missed: int = 8) -> DataFrame:
    """Per ``by``, the highest threshold that leaves at most ``most_missed`` percent of failures without an alert.

    ``scored`` has failure and failure_prob; probabilities count to nine decimals, and readings of equal
    probability are alerted together. Groups that are null or have no failure get no row. Adds the confusion
    counts and error rates at the threshold, and roc_auc, the chance that a failure scores above a reading without one.

    Readings are first counted per probability. Running counts over these, spread over tasks also within a group,
    give every threshold's misses and the rank sum behind roc_auc in one go.
    """
    counts = cut_lineage(scored.where(F.col(by).isNotNull()).groupBy(by, F.round("failure_prob", 9).alias("p")).agg(
        F.count_if(F.col("failure") == 1).alias("bad"), F.count_if(F.col("failure") != 1).alias("good")))
    curve = running_counts(counts, [by], "p", ["bad", "good"])
    below_bad, below_good = F.col("cum_bad") - F.col("bad"), F.col("cum_good") - F.col("good")
    pairs = F.col("bad").cast("decimal(19,0)") * (below_good * 2 + F.col("good")).cast("decimal(19,0)")
    # Misses only grow with the threshold. Those allowed depend on all failures, so a second pass over the counts picks it.
    totals = curve.groupBy(by).agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"), F.sum(pairs).alias("pairs"))
    points = curve.select(by, "p", below_bad.alias("fn"), below_good.alias("tn")).join(
        totals.where("all_bad > 0"), by).where(F.col("fn") * 100 <= F.col("all_bad") * most_missed)
    best = points.groupBy(by, "all_bad", "all_good", "pairs").agg(F.max("p").alias("threshold"), F.max("fn").alias("fn"), F.max("tn").alias("tn"))
    tp, fp = F.col("all_bad") - F.col("fn"), F.col("all_good") - F.col("tn")
    return best.select(
        by, "threshold", tp.alias("tp"), fp.alias("fp"), "fn", "tn", (F.col("fn") / F.col("all_bad")).alias("false_negative_rate"),
        F.coalesce(F.try_divide(fp, F.col("all_good")), F.lit(0.0)).alias("false_positive_rate"),
        F.try_divide(F.col("pairs").cast("double"), F.col("all_bad").cast("double") * F.col("all_good") * 2).alias("roc_auc"))
