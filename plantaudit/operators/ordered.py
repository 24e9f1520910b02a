"""Exact running counts and order statistics over ordered values, at any scale.

A window ``partitionBy(feature).orderBy(value)`` puts every value of a feature
into one task: ten features would mean ten tasks, however large the table. The
operators here keep the result exact but spread the work:

1. Count rows per distinct (group, value) first. Map-side partial aggregation
   collapses repeated values before any shuffle, and ties move together.
2. Cut each group's distinct values into order-preserving buckets (approximate
   quantile cuts, or a caller-supplied monotone bucket such as a hash prefix).
   The cuts only affect balance, never the result.
3. Total each bucket (a table of groups x buckets rows), take running offsets
   over that small table, and join them back.
4. Run the window within (group, bucket) and add the offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantaudit.session import cut_lineage

BUCKET = "_bucket"
VALUES_PER_BUCKET = 1_000_000
BROADCAST_GROUPS = 10_000
SKETCH = 8000  # size of a quantile sketch, whose ranks are then off by less than a thousandth of the rows


def per_group(groups: DataFrame) -> DataFrame:
    """A table of one or a few rows per group, written once; up to 10,000 rows are broadcast.

    A join with it then leaves the values where they are, instead of sending each group's to one task.
    """
    groups = cut_lineage(groups)
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def _approx_bucket(counts: DataFrame, keys: list[str], value: str, buckets: int) -> DataFrame:
    buckets = max(buckets, counts.count() // VALUES_PER_BUCKET)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), probs, 10 * buckets).alias("_cuts")
    ) if keys else counts.agg(F.percentile_approx(F.col(value), probs, 10 * buckets).alias("_cuts"))
    # The cuts below a value are counted in two steps, first in strides and then within one, as there may be many.
    stride = math.isqrt(buckets) + 1
    cuts = cuts.withColumn("_strides", F.filter("_cuts", lambda c, i: i % stride == stride - 1))
    joined = counts.join(per_group(cuts), keys) if keys else counts.crossJoin(F.broadcast(cuts))
    passed = F.size(F.filter("_strides", lambda c: c < F.col(value))) * stride
    joined = joined.withColumn("_passed", passed)
    bucket = F.col("_passed") + F.size(F.filter(F.slice("_cuts", F.col("_passed") + 1, F.lit(stride)), lambda c: c < F.col(value)))
    return joined.withColumn(BUCKET, bucket).drop("_cuts", "_strides", "_passed")


def running_counts(counts: DataFrame, keys: list[str], value: str, count_cols: list[str],
                   buckets: int = 64, bucket: Column | None = None) -> DataFrame:
    """Inclusive running sums of ``count_cols`` in ``value`` order within ``keys``.

    ``counts`` must hold one row per (keys, value). Adds ``cum_<c>`` for each
    count column. ``bucket`` may give a monotone (in value) bucket expression;
    otherwise approximate quantile cuts of the distinct values are used.
    """
    if bucket is not None:
        b = counts.withColumn(BUCKET, bucket)
    else:
        b = _approx_bucket(counts, keys, value, buckets)
    gkeys = keys + [BUCKET]
    totals = b.groupBy(*gkeys).agg(*[F.sum(c).alias(f"_tot_{c}") for c in count_cols])
    w_off = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gkeys, *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in count_cols]
    )
    w_run = Window.partitionBy(*gkeys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(offsets, gkeys).select(
        *b.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(w_run)).alias(f"cum_{c}") for c in count_cols],
    )
    return out.drop(BUCKET)


def exact_quantiles(long: DataFrame, keys: list[str], value: str, probs: list[float],
                    buckets: int = 64) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-null values the quantile p sits at 0-based position p * (n - 1);
    the values at floor and ceil of that position are interpolated (a median
    of an even count is the mean of the two middle values). Returns
    (keys..., p, n, q); groups with no non-null values get no row.
    """
    # The per-value counts feed four sub-plans (cuts, bucket totals, running
    # sums, group sizes); materialising them once in the shared checkpoint
    # folder keeps the input from being scanned and aggregated four times.
    counts = cut_lineage(value_counts(long, keys, value))
    return quantiles_from_counts(counts, keys, value, probs, buckets)


def value_counts(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., value, _n): rows per distinct non-null value, partially aggregated map-side."""
    return long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, probs: list[float],
                          buckets: int = 64) -> DataFrame:
    """``exact_quantiles`` over per-value counts as made by ``value_counts``."""
    cum = running_counts(counts, keys, value, ["_n"], buckets=buckets)
    cum = cum.select(*keys, value, (F.col("cum__n") - F.col("_n")).alias("_before"), F.col("cum__n").alias("_upto"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("n"))
    targets = totals.select(
        *keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).select(
        *keys, "n", "p",
        F.floor(F.col("p") * (F.col("n") - 1)).alias("_lo"),
        F.ceil(F.col("p") * (F.col("n") - 1)).alias("_hi"),
        (F.col("p") * (F.col("n") - 1) - F.floor(F.col("p") * (F.col("n") - 1))).alias("_frac"),
    )
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "n", "p", "_lo", "_hi", "_frac")
    in_lo = (F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_upto"))
    in_hi = (F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_upto"))
    cond = [F.col(f"_t_{k}") == F.col(k) for k in keys]
    joined = per_group(t).join(cum, cond) if keys else t.crossJoin(cum)
    hit = joined.where(in_lo | in_hi).select(
        *keys, "n", "p", "_frac",
        F.when(in_lo, F.col(value)).alias("_vlo"),
        F.when(in_hi, F.col(value)).alias("_vhi"),
    )
    agg = hit.groupBy(*keys, "n", "p", "_frac").agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"))
    q = F.when(F.col("_frac") == 0.5, (F.col("_vlo") + F.col("_vhi")) / 2).otherwise(
        F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    )
    return agg.select(*keys, "p", "n", q.cast("double").alias("q"))


def exact_medians(data: DataFrame, columns: list[str], rough: DataFrame | None = None, whole: str | None = None,
                  margin: float = 0.002) -> tuple[dict[str, float], DataFrame]:
    """The exact median of each column, ordering only the values close to it; a column without values has none.

    Quantile sketches bracket each median. One pass then counts what lies below and above the brackets, which
    collapses to a few rows, and how often each value inside occurs. ``rough`` may give rows of nearly the same
    distribution that are cheaper to read, as the brackets need not be exact: where one misses its median, all are widened.
    There may be up to 31 columns.

    Also returns feature, value and n for the values inside, and for all values of the column ``whole``, if named.
    """
    rough = data if rough is None else rough
    margins = [m for m in (margin * 8 ** i for i in range(10)) if m < 0.5]
    probs = F.array(*[F.lit(0.5 + side * m) for m in margins for side in (-1, 1)])
    sketches = rough.agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH).alias(c) for c in columns])
    near = sketches.select(*[F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, probs)).alias(c)
                             for c in columns]).first()
    for wider in range(len(margins) + 1):
        # ``sides`` tells by two bits a column where a row lies, so a row is counted once for all columns, and again
        # for each bracket it is inside of.
        sides, inside = F.lit(0).cast("bigint"), []
        for i, c in enumerate(columns):
            x, (low, high) = F.col(c).cast("double"), (near[c] or [])[2 * wider:2 * wider + 2] or (float("-inf"), float("nan"))
            sides += F.when(x < low, 1 << 2 * i).when(x <= high, 2 << 2 * i).when(x.isNotNull(), 3 << 2 * i).otherwise(0)
            inside.append(F.when((x >= low) & (x <= high), _counted(F.lit(c), F.lit(0), x)))
        row = _counted(F.lit(whole), sides, F.col(whole) if whole else F.lit(None))
        rows = data.select(F.explode(F.array(row, *inside)).alias("x")).where("x is not null").select("x.*")
        counts = cut_lineage(rows.groupBy("feature", "sides", "value").agg(F.count("*").alias("n")))
        sizes = counts.agg(*[F.sum(F.when(F.shiftright("sides", 2 * i).bitwiseAND(F.lit(3)) == side, F.col("n")).otherwise(0))
                             for i in range(len(columns)) for side in (1, 2, 3)]).first()
        ranks = []  # of the two middle values, counted inside the bracket
        for i, c in enumerate(columns):
            below, between, above = (x or 0 for x in sizes[3 * i:3 * i + 3])
            n = below + between + above
            if n:
                ranks.append((c, (n - 1) // 2 - below, n // 2 - below, between))
        if all(0 <= first and last < between for _, first, last, between in ranks):
            break
    counts = counts.where("value is not null").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    if not ranks:
        return {}, counts
    middle = F.broadcast(data.sparkSession.createDataFrame([r[:3] for r in ranks], "feature string, first bigint, last bigint"))
    running = running_counts(counts.where(F.col("feature").isin(columns)), ["feature"], "value", ["n"])
    found = running.join(middle, "feature").where((F.col("cum_n") > F.col("first")) & (F.col("cum_n") - F.col("n") <= F.col("last")))
    found = found.groupBy("feature").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    return {r.feature: (r.a + r.b) / 2 for r in found.collect()}, counts


def _counted(feature: Column, sides: Column, value: Column) -> Column:
    return F.struct(feature.cast("string").alias("feature"), sides.cast("bigint").alias("sides"), value.cast("double").alias("value"))
