"""Identify the language of texts by their nearest centroid in a space of weighted letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.words import text_slices

DIMENSIONS = 4096
UNKNOWN = "und"
_SLICE_ROWS = 512
_FULL_GRAMS = 100  # a text with fewer different n-grams can't come as near to a centroid
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[i for i in range(128) if not chr(i).isalpha()]] = 32  # only letters tell about a language


def gram_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Counts of hashed 2- and 3-byte sequences of whole texts, as rows x DIMENSIONS, a slice at a time.

    Case is ignored in ASCII and in Latin-1 letters; anything in ASCII but a letter is a space, and
    sequences with two spaces side by side are not counted.
    """
    for at, to, data, offsets in text_slices(column, rows=_SLICE_ROWS):
        b = _LOWER[data]
        b[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)] += 32
        row = np.repeat(np.arange(to - at), np.diff(offsets)) * DIMENSIONS
        two = (b[:-1] << 8) | b[1:]
        three = (two[:-1] << 8) | b[2:]
        counts = np.zeros((to - at) * DIMENSIONS)
        gap = two == 0x2020
        for grams, size, empty in ((two, 2, gap), (three, 3, gap[:-1] | gap[1:])):
            if not len(grams):
                continue
            slot = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) ^ (size * 1021)
            inside = (row[:len(grams)] == row[size - 1:]) & ~empty
            counts += np.bincount((row[:len(grams)] + slot)[inside], minlength=len(counts))
        yield at, to, counts.reshape(-1, DIMENSIONS)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF vectors."""
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class Model:
    """Centroids (unit length) of each language, each with the least cosine that it accepts."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _document_frequency(texts: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, dtype=np.int64)
        for batch in batches:
            for _, _, counts in gram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["slot", "n"])

    rows = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(DIMENSIONS)
    total[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return total


def _cluster(vectors: np.ndarray, k: int, seed: int, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; returns unit centroids and each vector's cosine with its own."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), size=min(k, len(vectors)), replace=False)]
    for _ in range(passes):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, (vectors @ centres.T)


def _typical(vectors: np.ndarray, share: float = 0.5, passes: int = 3) -> np.ndarray:
    """Which vectors have at least ``share`` of the median cosine with the centre of the typical ones.

    Texts with a wrong label are few and far from it, and would else make centroids of their own.
    """
    inside = np.ones(len(vectors), dtype=bool)
    for _ in range(passes):
        centre = vectors[inside].sum(axis=0)
        near = vectors @ (centre / max(np.linalg.norm(centre), 1e-12))
        inside = near >= share * np.median(near)
    return inside


def learn_centroids(vectors: np.ndarray, clusters: int, tolerance: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of one language's typical texts, and the least cosine that each accepts."""
    vectors = vectors[_typical(vectors)]
    centres, near = _cluster(vectors, clusters, seed)
    return centres, np.full(len(centres), tolerance * np.median(near.max(axis=1)))


def fit(labelled: DataFrame, clusters: int = 4, sample: int = 1000, tolerance: float = 0.25, seed: int = 7) -> Model:
    """Learn a model from rows with text and lang; rows without a lang or a letter are left out.

    N-gram weights come from all rows. The centroids are clustered, one task a language, from a
    sample that is bounded to about ``sample`` texts a language, picked by a hash of the text.
    Sampled texts far from the rest of their language are left out, as their label may be wrong. Centroids
    accept texts down to ``tolerance`` times the median cosine of the others, and short texts below that.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    df = _document_frequency(labelled.select("text"))
    idf = np.log((1 + df.max()) / (1 + df)) + 1.0
    picked = (labelled.join(F.broadcast(sizes.withColumnRenamed("lang", "of")), F.col("lang") == F.col("of"))
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.ceil(F.lit(sample) * (1 << 20) / F.col("n")))
              .select("lang", "text"))

    def learn(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        vectors = np.vstack([weigh(c, idf) for _, _, c in gram_counts(texts)])
        centres, floors = learn_centroids(vectors, clusters, tolerance, seed)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres), "centre": centres.tolist(),
                         "floor": floors})

    rows = picked.groupBy("lang").applyInArrow(learn, "lang string, centre array<double>, floor double").toArrow()
    rows = sorted(rows.to_pylist(), key=lambda r: (r["lang"], r["centre"]))
    return Model(idf, [r["lang"] for r in rows], np.array([r["centre"] for r in rows]).reshape(-1, DIMENSIONS),
                 np.array([r["floor"] for r in rows]))


def identify(text: Column, model: Model) -> Column:
    """A struct for each whole text: lang, score (cosine with the nearest centroid, 0 to 1), accepted.

    ``lang`` is always one of the model's languages; ``accepted`` is false where the text is too far
    from the centroid. Null text and text without a letter have lang und, score 0, accepted false,
    as has everything if the model has learned no language.
    """
    def nearest(texts: pa.Array) -> pa.Array:
        best, score, full = [], [], []
        for _, _, counts in gram_counts(texts):
            near = weigh(counts, model.idf) @ model.centroids.T
            best.append(near.argmax(axis=1))
            score.append(near.max(axis=1))
            full.append(np.sqrt(np.minimum((counts > 0).sum(axis=1) / _FULL_GRAMS, 1)))
        best = np.concatenate(best) if best else np.zeros(0, dtype=int)
        score = np.concatenate(score) if score else np.zeros(0)
        full = np.concatenate(full) if full else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(np.clip(score, 0, 1)),
             pa.array(score >= model.floors[best] * full, pa.bool_())], ["lang", "score", "accepted"])

    kind = "struct<lang:string,score:double,accepted:boolean>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return unknown.cast(kind)
    return F.when(has_letter(text), F.arrow_udf(nearest, kind)(text)).otherwise(unknown)
