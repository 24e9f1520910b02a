"""Reproducible splitting, sampling and class weighting.

Row choice is a fixed function of ``(seed, id)`` through ``xxhash64``, so it
does not depend on partitioning, file order or recomputation after a lost
executor. Exact split sizes need ranks within each class; instead of one
window per class (one task per class, however large), rows are cut into 4096
buckets by the top bits of the hash, bucket sizes are counted (a table of
classes x 4096 rows), and only the rows of the one boundary bucket per class
are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 12


def row_hash(seed: int, id_col: str = "reading_id"):
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def _largest_remainder(n_by_class: dict, t: int) -> dict:
    n = sum(n_by_class.values())
    base = {c: (t * k) // n for c, k in n_by_class.items()}
    rem = sorted(n_by_class, key=lambda c: (-((t * n_by_class[c]) % n), c))
    for c in rem[: t - sum(base.values())]:
        base[c] += 1
    return base


def _with_buckets(df: DataFrame, strata: str | None, seed: int, id_col: str) -> DataFrame:
    h = row_hash(seed, id_col)
    key = F.col(strata) if strata else F.lit(0)
    return df.select("*", key.alias("_stratum"), h.alias("_h"),
                     (F.shiftright(h, 64 - HASH_BITS) + (1 << (HASH_BITS - 1))).alias("_b"))


def _bucket_counts(df: DataFrame, strata: str | None, seed: int, id_col: str) -> dict:
    """{stratum: {bucket: rows}}: at most strata x 4096 numbers reach the driver."""
    per: dict = {}
    for r in _with_buckets(df, strata, seed, id_col).groupBy("_stratum", "_b").count().collect():
        per.setdefault(r["_stratum"], {})[r["_b"]] = r["count"]
    return per


def _quota_split(df: DataFrame, strata: str | None, quotas_fn, seed: int, id_col: str,
                 per: dict | None = None) -> DataFrame:
    base = _with_buckets(df, strata, seed, id_col)
    if per is None:
        per = _bucket_counts(df, strata, seed, id_col)
    quotas = quotas_fn({c: sum(v.values()) for c, v in per.items()})
    cut_rows = []
    for c, buckets in per.items():
        q, cum = quotas.get(c, 0), 0
        bstar, rest = -1, 0
        for b in sorted(buckets):
            if cum + buckets[b] >= q:
                bstar, rest = (b, q - cum) if q > 0 else (-1, 0)
                break
            cum += buckets[b]
        cut_rows.append((c, bstar, rest))
    spark = df.sparkSession
    stype = base.schema["_stratum"].dataType.simpleString()
    cuts = spark.createDataFrame(cut_rows, f"_stratum {stype}, _bstar int, _rest long")
    j = base.join(F.broadcast(cuts), "_stratum")
    plain = j.where(F.col("_b") != F.col("_bstar")).withColumn("_test", F.col("_b") < F.col("_bstar"))
    w = Window.partitionBy("_stratum", "_b").orderBy("_h", id_col)
    edge = j.where(F.col("_b") == F.col("_bstar")).withColumn("_test", F.row_number().over(w) <= F.col("_rest"))
    out = plain.unionByName(edge)
    return out.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")) \
        .drop("_stratum", "_h", "_b", "_bstar", "_rest", "_test")


def stratified_split(prepared: DataFrame, label: str = "failure", test_size: float = 0.2, seed: int = 42,
                     id_col: str = "reading_id") -> DataFrame:
    """80/20 split keeping each class's share; falls back to ``random_split`` if a class has < 2 rows.

    The test set has ceil(test_size * n) rows, shared among classes by largest
    remainder. Returns the input columns plus ``split``.
    """
    # Class sizes are the per-class sums of the hash-bucket counts, so one
    # pass over the input serves both the fallback check and the quotas.
    per = _bucket_counts(prepared, label, seed, id_col)
    sizes = {c: sum(v.values()) for c, v in per.items()}
    n = sum(sizes.values())
    if n == 0 or min(sizes.values()) < 2:
        return random_split(prepared, test_size, seed, id_col)
    t = math.ceil(test_size * n - 1e-9)
    return _quota_split(prepared, label, lambda by: _largest_remainder(by, t), seed, id_col, per)


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, id_col: str = "reading_id") -> DataFrame:
    """Exactly ceil(test_size * n) test rows, chosen by hash of (seed, id), without strata."""
    return _quota_split(df, None, lambda by: {c: math.ceil(test_size * k - 1e-9) for c, k in by.items()},
                        seed, id_col)


def deal_folds(df: DataFrame, k: int = 5, label: str = "failure", seed: int = 42, id_col: str = "reading_id") -> DataFrame:
    """Add ``fold``, 0 to k - 1: each class is dealt evenly, so that its folds differ by one row at most.

    Rows are dealt in the order of their hash, so a row's fold depends on the seed and the ids only. Each of 65,536
    stretches of hashes is ordered by itself; the rows before it are known from the stretches' counts.
    """
    h = row_hash(seed, id_col)
    rows = df.select("*", h.alias("_h"), F.shiftright(h, 48).alias("_stretch"))
    before = Window.partitionBy(label).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(label, "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(F.col(label).alias("_class"), F.col("_stretch").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(label, "_stretch").orderBy("_h", id_col)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1)
    dealt = ranked.join(starts, F.col(label).eqNullSafe(F.col("_class")) & (F.col("_stretch") == F.col("_of")))
    return dealt.select(*df.columns, ((F.col("_start") + F.col("_rank")) % k).cast("int").alias("fold"))


def balanced_weights(train: DataFrame, label: str = "failure") -> DataFrame:
    """weight = n / (k * n_c) on training rows; each class's weights sum to n / k."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = per.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = per.crossJoin(tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    # One row per class: a broadcast of a table whose size is the number of labels.
    return train.join(F.broadcast(w), label)


def segment_multiplier(code: str = "type_code", label: str = "failure",
                       multipliers: dict[int, float] | None = None):
    multipliers = multipliers if multipliers is not None else {2: 8.0, 1: 1.2}
    expr = F.when(F.lit(False), F.lit(None))
    for c, m in multipliers.items():
        expr = expr.when((F.col(label) == 1) & (F.col(code) == c), F.lit(float(m)))
    return expr.otherwise(F.lit(1.0))


def segment_weights(train: DataFrame, label: str = "failure", code: str = "type_code",
                    multipliers: dict[int, float] | None = None) -> DataFrame:
    """Balanced weights times a multiplier for failures of selected type codes."""
    bw = balanced_weights(train, label)
    m = segment_multiplier(code, label, multipliers)
    return bw.withColumn("multiplier", m).withColumn("weight", F.col("weight") * F.col("multiplier"))


def weight_audit(weighted: DataFrame, label: str = "failure", code: str = "type_code") -> DataFrame:
    return weighted.groupBy(code, label).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"), F.max("multiplier").alias("multiplier"),
    )


def sample_n(df: DataFrame, n: int = 100, seed: int = 42, id_col: str = "reading_id") -> DataFrame:
    """min(n, rows) distinct rows without replacement, by hash order: a distributed top-n."""
    return df.orderBy(row_hash(seed, id_col), F.col(id_col)).limit(n)


def first_per_class(df: DataFrame, label: str = "failure", k: int = 1, id_col: str = "reading_id") -> DataFrame:
    """The k rows with the smallest id per true class.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the
    shuffle, so each task forwards at most k rows per class.
    """
    w = Window.partitionBy(label).orderBy(id_col)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
