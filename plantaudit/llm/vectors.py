"""Link vectors of high cosine by filtering them through random spherical caps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.shared import connected_groups, save_table

SKETCH_BITS = 128


def _filters(size: int, codes: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, and unit code words for each half of the rotated space."""
    rng = np.random.default_rng(seed + size)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    first, second = rng.normal(size=(codes, (size + 1) // 2)), rng.normal(size=(codes, size // 2))
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    return rotation, unit(first), unit(second)


def caps(vector: np.ndarray, codes: int, height: float, seed: int) -> list[np.ndarray]:
    """For unit vectors, the numbers of all caps that hold each.

    A cap's direction is a pair of code words, one for each half of the space, so codes**2 directions
    cost 2 * codes products. Decoding walks the first half's words from the best down, and takes all
    of the second half's that lift the sum over ``height`` standard deviations.
    """
    size = vector.shape[1]
    rotation, first, second = _filters(size, codes, seed)
    turned = vector @ rotation
    half = (size + 1) // 2
    a, b = turned[:, :half] @ first.T, turned[:, half:] @ second.T
    need = height * np.sqrt(2.0 / size)
    out = []
    for x, y in zip(a, b, strict=True):
        i, j = np.flatnonzero(x >= need - y.max()), np.flatnonzero(y >= need - x.max())
        at = np.nonzero(x[i][:, None] + y[j][None, :] >= need)
        out.append(i[at[0]].astype(np.int64) * codes + j[at[1]])
    return out


def _usable(vector: Column) -> Column:
    """Neither null nor zero, without null, infinite or undefined components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, id_column: str, vector_column: str, cosine: float = 0.9,
                 codes: int = 1024, height: float = 3.5, differ: int = 40, seed: int = 5) -> DataFrame:
    """One row for each row of ``vectors``: its id, n_links, component_id and kept.

    ``n_links`` counts the other rows whose cosine with this one, in double precision, is at least
    ``cosine``; ``component_id`` is the smallest id reachable over links and ``kept`` marks it.
    A vector that is null, zero, or holds a null or non-finite component links with nothing, and
    vectors of different lengths don't link. Rows that repeat an id count as rows of their own.
    Rows with a null id have a null component_id unless linked to one that has an id.

    Equal vectors are put together first. The rest meet in the caps that hold both: with the default
    codes and height a vector of 64 components is in about 140 of a million caps, and 99.4 % of the pairs
    of cosine 0.9, and all closer ones tried, share at least one. Pairs whose 128-bit sign sketches differ in more than
    ``differ`` bits are dropped before their vectors are joined and compared; at cosine 0.9 eighteen bits
    differ on average, and more than 40 in less than one pair in a million. Of unrelated pairs about one in 75,000 stays.
    """
    as_double = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).alias("id"), as_double.alias("v")).withColumn(
        "v", F.when(_usable(F.col("v")), F.transform("v", lambda x: x + F.lit(0.0))))
    rows = rows.withColumn("key", F.xxhash64("v"))
    points = save_table(rows.where("v is not null").groupBy("key", "v").agg(
        F.min("id").alias("low"), F.count("*").alias("copies")).withColumn("point", F.xxhash64("key", "v")), "points")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sizes = np.diff(part.column("v").offsets.to_numpy())
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    v = own.column("v").flatten().to_numpy().reshape(-1, size)
                    v = v / np.abs(v).max(axis=1, keepdims=True)
                    v /= np.linalg.norm(v, axis=1, keepdims=True)
                    signs = v @ np.random.default_rng(seed + 1).normal(size=(size, SKETCH_BITS)) > 0
                    sketch = np.packbits(signs, axis=1).view(np.int64)
                    held = caps(v, codes, height, seed)
                    times = [len(x) for x in held]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(held) + int(size) * codes * codes),
                         pa.array(np.repeat(own.column("point").to_numpy(), times)),
                         *[pa.array(np.repeat(half, times)) for half in sketch.T]], ["cap", "point", "s", "t"])

    placed = points.select("point", "v").mapInArrow(place, "cap bigint, point bigint, s bigint, t bigint")
    placed = save_table(placed, "caps")
    pairs = (placed.alias("a").join(placed.alias("b"), F.expr(
        f"a.cap = b.cap and a.point < b.point and bit_count(a.s ^ b.s) + bit_count(a.t ^ b.t) <= {differ}"))
        .select(F.col("a.point").alias("a"), F.col("b.point").alias("b")).distinct())
    ends = points.select("point", "v", "copies")

    @F.arrow_udf("double")
    def cosines(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a))
        sizes = np.diff(a.offsets.to_numpy())
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            x = a.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
            y = b.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
            x, y = (z / np.abs(z).max(axis=1, keepdims=True) for z in (x, y))
            out[own] = np.einsum("ij,ij->i", x, y) / np.sqrt(
                np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
        return pa.array(out)

    links = save_table(
        pairs.join(ends.toDF("a", "va", "copies_a"), "a").join(ends.toDF("b", "vb", "copies_b"), "b")
        .where(cosines("va", "vb") >= cosine).select("a", "b", "copies_a", "copies_b"), "links")
    linked = links.select(F.explode(F.array(F.struct(F.col("a").alias("point"), F.col("copies_b").alias("n")),
                                            F.struct(F.col("b").alias("point"), F.col("copies_a").alias("n"))))
                          .alias("e")).groupBy("e.point").agg(F.sum("e.n").alias("others"))
    groups = connected_groups(links).select(F.col("node").alias("point"), "component")
    placed_points = (points.select("point", "key", "low", "copies").join(linked, "point", "left")
                     .join(groups, "point", "left").withColumn("component", F.coalesce("component", "point")))
    lowest = placed_points.groupBy("component").agg(F.min("low").alias("component_id"))
    known = placed_points.join(lowest, "component").select(
        F.col("key").alias("of"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.select("id", F.when(F.col("v").isNotNull(), F.col("key")).alias("key")).join(
        known, F.col("key") == F.col("of"), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
