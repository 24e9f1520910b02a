"""Find documents that share most of their word n-grams, with trees over n-gram group counts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.shared import connected_groups, drop_table, likely_in, save_table
from plantaudit.llm.words import mix, split_words, text_slices, window_hashes

GROUPS = 64
LEAF = 32
_GROWTH = 1.4
_BLOCK_DOCS = 1500
_BLOCK_GRAMS = 2_000_000
_MANY = 2000  # sets of a band that are all compared by their numbers of common bands


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z taken as a-z.

    A text with fewer than ``size`` words has one n-gram, all its words; one without words has none.
    """
    for _, _, data, offsets in text_slices(column):
        words = split_words(data, offsets, lower=True)
        at, grams = window_hashes(words, size)
        first = np.searchsorted(at, words.first)
        for r in range(words.rows):
            if first[r + 1] > first[r]:
                yield np.unique(grams[first[r]:first[r + 1]])
            else:
                yield _combine(words.hash[words.first[r]:words.first[r + 1]])


def _combine(own: np.ndarray) -> np.ndarray:
    """All of a short text's words as one n-gram."""
    if not len(own):
        return own
    total = np.uint64(len(own))
    for h in own:
        total = mix(np.array([total]) ^ h)[0]
    return np.array([total], dtype=np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int(mix(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(grams)))
               .view(np.int64)[0]) if len(grams) else 0


def size_classes(n: int, alike: Fraction) -> list[tuple[int, int]]:
    """Classes (number, largest size) in which a set of ``n`` n-grams can meet one of its size or larger."""
    found, number, low, high = [], 0, 0, 1
    while alike * (low + 1) <= n:
        if n <= high:
            found.append((number, high))
        number, low, high = number + 1, high, max(high + 1, int(high * _GROWTH))
    return found


def band_keys(grams: np.ndarray, alike: Fraction) -> list[list[int]]:
    """For each size class of the set: the class, the keys that a set like it has in common with it at least, and a
    key for each band of the hash range.

    Two sets of a class that are alike differ in at most d n-grams, and so in at most d bands. The range is cut
    into more bands than that. A set with more than d filled bands shares one of these with every set like it, and
    its empty bands, which unrelated sets have too, get no key.
    """
    mixed = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mix(grams), out=mixed[1:])
    out = []
    for number, high in size_classes(len(grams), alike):
        differ = int(2 * high * (1 - alike) / (1 + alike))
        bands = differ + 2 + differ // 5
        step = (1 << 64) // bands + 1
        edges = np.searchsorted(grams, np.arange(1, bands, dtype=np.uint64) * np.uint64(step)) if bands > 1 else []
        at = np.concatenate([[0], edges, [len(grams)]]).astype(np.int64)
        place = np.arange(bands, dtype=np.uint64) + np.uint64(number << 32)
        keys = mix((mixed[at[1:]] - mixed[at[:-1]]) ^ mix(place)).view(np.int64)
        filled = at[1:] > at[:-1]
        spare = int(filled.sum()) - differ
        out.append([number, max(spare, 1), *(keys[filled] if spare > 0 else keys).tolist()])
    return out


class CountTree:
    """Sets as points whose coordinates count their n-grams by hash group, packed into boxes.

    The overlap of two sets is at most the sum of their coordinates' minima, and that of a set and any
    set in a box at most the sum with the box's upper corner.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                                for s in sets]).astype(np.int32)
        self.leaves: list[np.ndarray] = []
        todo = [np.arange(len(sets))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF:
                self.leaves.append(own)
                continue
            spread = np.ptp(self.points[own], axis=0)
            order = own[np.argsort(self.points[own, spread.argmax()] if np.ptp(self.size[own]) < spread.max() * 4
                                   else self.size[own], kind="stable")]
            todo += [order[:len(order) // 2], order[len(order) // 2:]]
        self.corner = np.stack([self.points[x].max(axis=0) for x in self.leaves])
        self.least = np.array([self.size[x].min() for x in self.leaves])

    def near(self, i: int, alike: Fraction) -> np.ndarray:
        """Points whose overlap with point ``i`` can be large enough."""
        share = float(alike / (1 + alike)) - 1e-9
        point, size = self.points[i], self.size[i]
        boxes = np.minimum(self.corner, point).sum(axis=1) >= share * (self.least + size)
        if not boxes.any():
            return np.zeros(0, dtype=np.int64)
        found = np.concatenate([self.leaves[b] for b in np.flatnonzero(boxes)])
        return found[np.minimum(self.points[found], point).sum(axis=1) >= share * (self.size[found] + size)]


def spanning_links(sets: list[np.ndarray], side: np.ndarray | None, alike: Fraction) -> list[tuple[int, int]]:
    """Links that connect whatever sets are connected; with ``side``, by links between sides only."""
    tree = CountTree(sets)
    vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(tree.size)[:-1])
    seen = np.zeros(len(vocabulary), dtype=bool)
    label = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        other = tree.near(i, alike)
        other = other[(other > i) & (label[other] != label[i])]
        if side is not None:
            other = other[side[other] != side[i]]
        if not len(other):
            continue
        seen[ids[i]] = True
        starts = np.cumsum(tree.size[other]) - tree.size[other]
        both = np.add.reduceat(seen[np.concatenate([ids[j] for j in other])].astype(np.int64), starts)
        seen[ids[i]] = False
        either = tree.size[other] + tree.size[i] - both
        for j in other[both * alike.denominator >= either * alike.numerator]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Groups (node, component) of sets that may be alike, from their band keys (node, need, band).

    Sets that are alike have at least ``need`` bands in common, for either one's ``need``; unrelated ones that share a
    phrase have one or two. A band of more than ``_MANY`` sets joins them all instead, so that no pair is lost.
    """
    keys = keys.repartition("band")
    met = keys.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head <> last")
    shared = save_table(keys.join(met.drop("last"), "band").distinct(), "gram-bands")
    able = shared.groupBy("node").agg(F.count("*").alias("n"), F.max("need").alias("most")).where("n >= most").select("node")
    left = save_table(shared.join(able, "node"), "gram-bands")
    drop_table(shared)

    def enough(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("need").alias("need")).where("n >= need").select("a", "b")

    # Most of a large group is joined through the first set of each band. Only pairs between groups are listed then.
    near = save_table(enough(left.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b"), "need")), "gram-pairs")
    groups = connected_groups(near)
    sizes = left.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1")
    placed = left.select("node", "need", "band").join(groups, "node", "left").join(sizes, "band").withColumn(
        "component", F.coalesce("component", "node"))
    few = placed.where(F.col("n") <= _MANY).select("band", "node", "need", "component")
    pairs = few.toDF("band", "a", "need_a", "of_a").join(few.toDF("band", "b", "need_b", "of_b"), "band").where("a < b and of_a <> of_b")
    pairs = enough(pairs.select("a", "b", F.greatest("need_a", "need_b").alias("need")))
    many = placed.where(F.col("n") > _MANY).select(F.col("first").alias("a"), F.col("node").alias("b"))
    found = connected_groups(near.union(pairs).union(many))
    for table in (left, near):
        drop_table(table)
    return found


def group_documents(docs: DataFrame, size: int = 5, alike: str = "0.8") -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, body, n_shingles, component_id, group_key.

    Two documents link when the Jaccard similarity of their sets of ``size``-word n-grams is at least
    ``alike``; ``component_id`` is the smallest doc_id reachable over links. ``group_key`` tells groups apart
    whatever their doc_ids, and is null for an empty set. ``body`` is xxhash64 of the text, which tells rows
    of one doc_id apart. Null texts and texts without words have an empty set and link with nothing. Repeated rows
    are answered one by one. A null doc_id takes part, but is never the smallest.

    Sets that share enough band keys (see ``band_keys``) are candidates. Candidates that hang together form
    a group, whose texts meet in one task, or in several if they are many: then the group is dealt into
    blocks and each pair of blocks has a task. There a tree of group counts rules out most pairs and
    the rest are compared exactly; what a task returns connects its sets without listing all pairs.
    """
    alike = Fraction(alike)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(gram_sets(part.column("text"), size))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("body"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) for s in sets], pa.int64()),
                     pa.array([band_keys(s, alike) for s in sets], pa.list_(pa.list_(pa.int64())))],
                    ["doc_id", "body", "n_shingles", "key", "bands"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = save_table(docs.withColumn("body", F.xxhash64("text")).mapInArrow(
        describe, "doc_id bigint, body bigint, n_shingles bigint, key bigint, bands array<array<bigint>>"), "gram-sets")
    classes = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "key", F.explode("bands").alias("bands"))
    classes = classes.withColumn("node", F.xxhash64("key", F.col("bands")[0]))

    groups = candidate_groups(classes.select("node", F.col("bands")[1].alias("need"),
                                             F.explode(F.expr("slice(bands, 3, size(bands) - 2)")).alias("band")))

    # One text for each set of a group, and the blocks of large groups.
    members = save_table(
        classes.groupBy("node").agg(F.min(F.struct("doc_id", "key", "n_shingles")).alias("one"))
        .join(groups.union(groups.select("component", "component")).distinct(), "node")
        .select("component", "one.*"), "gram-groups")
    banded, sets = sets, save_table(sets.drop("bands"), "gram-keys")
    drop_table(banded)
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / _BLOCK_DOCS, F.sum("n_shingles") / _BLOCK_GRAMS)).cast("int").alias("blocks"))
    tasks = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .select("component", "doc_id", "key", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")))
    tasks = save_table(tasks.select("component", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
                                    "block", "key", F.col("doc_id").alias("of")), "gram-tasks")

    def compare(table: pa.Table) -> pa.Table:
        found = {}
        for key, block, grams in zip(table["key"].to_pylist(), table["block"].to_pylist(),
                                     gram_sets(table["text"].combine_chunks(), size), strict=True):
            if set_key(grams) == key:  # else another text with the same doc_id
                found[key] = block, grams
        if len(found) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        order = sorted(found)
        side = np.array([found[k][0] for k in order]) if table["p"][0] != table["q"][0] else None
        links = spanning_links([found[k][1] for k in order], side, alike)
        return pa.table({"a": pa.array([order[i] for i, _ in links], pa.int64()),
                         "b": pa.array([order[j] for _, j in links], pa.int64())})

    texts = likely_in(docs, F.col("doc_id"), members.select("doc_id"))
    links = (tasks.join(texts, F.col("of").eqNullSafe(F.col("doc_id"))).select("component", "p", "q", "block", "key", "text")
             .groupBy("component", "p", "q").applyInArrow(compare, "a bigint, b bigint"))
    linked = connected_groups(links).withColumnRenamed("node", "set")
    for table in (members, tasks):
        drop_table(table)
    linked = linked.union(linked.select("component", "component")).distinct()
    found = sets.select("doc_id", "body", "n_shingles", "key").join(linked, F.col("key") == F.col("set"), "left").withColumn(
        "component", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("key"))))
    lowest = found.where("component is not null").groupBy(F.col("component").alias("of")).agg(
        F.min("doc_id").alias("component_id"))
    return found.join(lowest, F.col("component") == F.col("of"), "left").select(
        "doc_id", "body", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component").alias("group_key"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of ``group_documents``: the one with the smallest doc_id.

    Texts without words stay. Of rows that repeat doc_id and text one stays; where different texts of a
    group share its smallest doc_id, the one with the smallest hash stays. A null doc_id comes last.
    """
    groups = group_documents(docs, **options)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body")
    alone = groups.where("group_key is null").select("doc_id", "body")
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(row).alias("row")).select(
        "row.doc_id", "row.body")
    kept = first.union(alone).distinct().toDF("of", "of_body")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("of")) & (F.col("body") == F.col("of_body")))
            .dropDuplicates(["id", "body"]).select("doc.*"))
