"""Remove long passages that an earlier document already has, with a graph of word k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.shared import join_keys, save_table
from plantaudit.llm.words import Words, mix, spans_hash, split_words, text_slices, window_hashes

_SECOND_BASE = 0x8CB92BA72F3D8DD7 | 1


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over x[i:i + width] for each i, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


def edges(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k-mers that stand for a text's windows of ``length`` words: first word, hash, surroundings.

    k is half of ``length``. Of the k-mers inside each window the one with the least hash is chosen, so
    equal windows choose equal k-mers. The surroundings are a hash of all words of any window that can
    hold the k-mer, and of its place in them.
    """
    k = length // 2
    at, hashes = window_hashes(words, k)
    width = length - k + 1
    if len(at) < width:
        return at[:0], hashes[:0], hashes[:0]
    least = _slide(hashes, width, np.minimum)
    least = np.where(words.row[at[:len(least)]] == words.row[at[width - 1:]], least, np.uint64(0))
    pad = np.zeros(width - 1, dtype=np.uint64)
    chosen = np.flatnonzero((_slide(np.concatenate([pad, least, pad]), width, np.maximum) == hashes) & (hashes > 0))
    first = at[chosen]
    row = words.row[first]
    start = np.maximum(first - (length - k), words.first[row])
    end = np.minimum(first + length, words.first[row + 1])
    around = mix(spans_hash(words.hash, start, end, _SECOND_BASE) + (first - start).astype(np.uint64))
    return first, hashes[chosen], around


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of a text's words lie in a window that starts at one of ``starts``."""
    change = np.zeros(words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _holders(words: Words, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows that hold the k-mers at ``first``: window starts, and the k-mer of each."""
    spread = np.arange(length - length // 2 + 1)
    start = (first[:, None] - spread[None, :]).ravel()
    own = np.repeat(np.arange(len(first)), len(spread))
    row = words.row[first][own]
    fits = (start >= words.first[row]) & (start + length <= words.first[row + 1])
    return start[fits], own[fits]


def find_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that lose words: doc_id, body, n_removed, kept.

    A word is removed if it lies in a window of ``length`` words of its document whose words also stand
    in a document of smaller doc_id. ``kept`` are the other words, joined by single spaces; ``body`` is
    xxhash64 of the text, which tells rows of one doc_id apart. Repeated rows are listed once. Null text
    has no words. Rows without a doc_id keep all words and take none from others; rows of one doc_id
    take none from each other.

    The corpus is seen as a De Bruijn graph whose edges are k-mers of half the window's length, thinned
    to those that are least in some window. An edge on a nonbranching path has the same surroundings
    wherever it occurs, so one join settles all its windows at once: its smallest doc_id owns them. Only at
    branches, where copies part or texts end, are single windows compared, by two 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("body", F.xxhash64("text"))

    def list_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, to, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets)
                first, edge, around = edges(words, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at:to][words.row[first]], pa.int64()), pa.array(edge.view(np.int64)),
                     pa.array(around.view(np.int64))], ["doc_id", "edge", "around"])

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        list_edges, "doc_id bigint, edge bigint, around bigint")
    found = save_table(found, "edges")
    repeated = (found.groupBy("edge").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                          (F.min("around") == F.max("around")).alias("straight"), F.count("*").alias("n"))
                .where("owner < last").select("edge", F.when(F.col("straight"), F.col("owner")).alias("owner"), "n"))
    repeated = save_table(repeated, "repeated-edges")
    # An edge that only its owner is left to hold needs no second look, unless it is at a branch.
    by_doc = (join_keys(found.select("doc_id", "edge"), repeated, ["edge"]).where("owner is null or owner < doc_id")
              .groupBy("doc_id").agg(F.collect_set("edge").alias("known"),
                                     F.collect_set(F.when(F.col("owner").isNull(), F.col("edge"))).alias("branches")))
    suspects = save_table(docs.join(by_doc, "doc_id"), "repeat-suspects")

    def windows_at_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets)
                first, edge, _ = edges(words, length)
                part = batch.slice(at, to - at)
                start = _chosen_windows(words, first, edge, part.column("branches"), length)
                row = words.row[start]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("body").take(pa.array(row)),
                     pa.array(start - words.first[row], pa.int64()),
                     pa.array(spans_hash(words.hash, start, start + length, _SECOND_BASE).view(np.int64)),
                     pa.array(spans_hash(mix(words.hash), start, start + length, _SECOND_BASE).view(np.int64))],
                    ["doc_id", "body", "start", "h1", "h2"])

    windows = save_table(suspects.where("size(branches) > 0").mapInArrow(
        windows_at_branches, "doc_id bigint, body bigint, start bigint, h1 bigint, h2 bigint"), "windows")
    owners = save_table(windows.groupBy("h1", "h2").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where("owner < last").drop("last"), "window-owners")
    copied = (join_keys(windows, owners, ["h1", "h2"]).where("owner < doc_id")
              .groupBy("doc_id", "body").agg(F.collect_set("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets)
                first, edge, _ = edges(words, length)
                part = batch.slice(at, to - at)
                start = _chosen_windows(words, first, edge, part.column("straight"), length)
                more = part.column("starts").to_pylist()
                more = np.concatenate([np.array(x or [], dtype=np.int64) + words.first[r] for r, x in enumerate(more)])
                gone = covered(np.concatenate([start, more]), length, len(words.start))
                body = data.tobytes()
                kept = [b" ".join(body[words.start[i]:words.end[i]] for i in np.flatnonzero(~gone[a:b]) + a).decode()
                        for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                removed = np.bincount(words.row, weights=gone, minlength=words.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("body"), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "body", "n_removed", "kept"])

    return (suspects.withColumn("straight", F.array_except("known", "branches"))
            .join(copied, ["doc_id", "body"], "left").where("size(straight) > 0 or starts is not null")
            .select("doc_id", "body", "text", "straight", "starts").dropDuplicates(["doc_id", "body"])
            .mapInArrow(cut, "doc_id bigint, body bigint, n_removed bigint, kept string").where("n_removed > 0"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, see ``find_repeats``; other texts stay as they are."""
    cut = find_repeats(docs, length).select(F.col("doc_id").alias("of"), F.col("body").alias("of_body"), "kept")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (rows.join(cut, (F.col("doc.doc_id") == F.col("of")) & (F.xxhash64("doc.text") == F.col("of_body")), "left")
            .withColumn("doc", F.col("doc").withField("text", F.coalesce("kept", "doc.text"))).select("doc.*"))


def _chosen_windows(words: Words, first: np.ndarray, edge: np.ndarray, chosen: pa.Array, length: int) -> np.ndarray:
    """Starts of the windows that hold one of each row's ``chosen`` edges."""
    lists = [np.array(x or [], dtype=np.int64).view(np.uint64) for x in chosen.to_pylist()]
    row = words.row[first]
    ends = np.searchsorted(row, np.arange(words.rows + 1))
    wanted = np.concatenate([np.isin(edge[a:b], x) for a, b, x in zip(ends[:-1], ends[1:], lists, strict=True)]) \
        if len(lists) else np.zeros(0, dtype=bool)
    return np.unique(_holders(words, first[wanted], length)[0])
