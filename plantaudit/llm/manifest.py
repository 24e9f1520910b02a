"""Merkle trees over the rows of a dataset, kept as blocks that each hold a whole subtree.

A row's digest is a leaf. Each source has a tree, and the roots of all sources have one above them. Every three
neighbours have their common digest as parent; at the end of a level there may be fewer. A tree is cut at every
seventh level into blocks of up to 2,187 leaves. The roots of blocks are the leaves of the blocks above, so a tree
of any size is built in a few rounds, each spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantaudit.llm.shared import save_table
from plantaudit.operators.ordered import per_group

FAN = 3
HEIGHT = 7
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as its number of UTF-8 bytes, a colon and the value; a null as a hyphen."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to, given what stands before and after it on each level."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level.before, own, level.after), 256))


def tree_size(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


@cache
def places(levels: int, depth: int) -> list[int]:
    """Where the nodes at ``depth`` are stored in a full tree of so many levels, in van Emde Boas order.

    The tree is cut at half its height. The upper part comes first, then each of the trees below it, and all of
    them are stored in this way themselves. So the nodes on a path lie close together whatever the size of a
    memory page, and places follow from arithmetic alone.
    """
    node = np.arange(FAN ** depth)
    place = np.zeros_like(node)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
        else:
            levels, depth = levels - upper, depth - upper
            place += tree_size(upper) + node // FAN ** depth * tree_size(levels)
            node %= FAN ** depth
    return place.tolist()


def block_height(n: int, most: int) -> int:
    """Levels above the leaves in a block of a tree with ``n`` leaves."""
    return next((h for h in range(most) if FAN ** h >= n), most)


def build_block(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block by their places; the root is the first. Places without a node are empty."""
    nodes = [""] * tree_size(height + 1)
    row = leaves
    for depth in range(height, -1, -1):
        for place, digest in zip(places(height + 1, depth), row):
            nodes[place] = digest
        row = [sha256("".join(row[i:i + FAN]).encode()).hexdigest() for i in range(0, len(row), FAN)]
    return nodes


def neighbours(nodes: list[str], height: int, leaf: int) -> Iterator[tuple[str, str]]:
    """What stands before and after the leaf, and each node above it, among the children of the same parent."""
    for depth in range(height, 0, -1):
        row, first = places(height + 1, depth), leaf - leaf % FAN
        yield "".join([nodes[p] for p in row[first:leaf]]), "".join([nodes[p] for p in row[leaf + 1:first + FAN]])
        leaf //= FAN


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its ``tree`` by ``order``, and ``n``, the rows of the tree.

    Rows are sorted over all tasks, so one tree may hold most of them. Equal rows are told apart by where they were written.
    """
    rows = save_table(rows.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    order = ["tree", *order, "row"]
    rows = save_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn(
        "place", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("task", F.shiftright("place", 33))
    runs = rows.groupBy("tree", "task").agg(F.count("*").alias("own"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("task")) - F.col("own")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("own").over(tree).alias("n"))
    return rows.join(per_group(runs), ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift"))


def _grow(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Blocks over ``leaves`` (tree, at, n, digest, item), then blocks over their roots, until each tree has one root."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at").combine_chunks()
        nodes = build_block(table["digest"].to_pylist(), block_height(table["n"][0].as_py(), height))
        items = table["item"].chunk(0)
        return pa.table({
            "tree": table["tree"][:1], "block": table["block"][:1], "n": table["n"][:1], "root": [nodes[0]],
            "nodes": pa.array([bytes.fromhex("".join(d or "0" * 64 for d in nodes))], pa.binary()),
            "items": pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)})

    tiers, span = [], FAN ** height
    while True:
        kind = leaves.schema["item"].dataType.simpleString()
        tiers.append(save_table(
            leaves.select("tree", F.expr(f"at div {span}").alias("block"), "at", "n", "digest", "item").groupBy("tree", "block")
            .applyInArrow(build, f"tree string, block bigint, n bigint, root string, nodes binary, items array<{kind}>"), "manifest-blocks"))
        more = tiers[-1].where(F.col("n") > span)
        if more.isEmpty():
            return tiers
        leaves = more.select("tree", F.col("block").alias("at"), F.expr(f"(n + {span - 1}) div {span}").alias("n"),
                             F.col("root").alias("digest"), F.struct("block").alias("item"))


def _open(blocks: DataFrame, most: int) -> DataFrame:
    """The leaves of ``blocks`` (with the ``path`` above each), each with its digest and its own path."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                items = batch["items"][row].values
                body = batch["nodes"][row].as_py().hex()
                nodes = [body[i:i + 64] for i in range(0, len(body), 64)]
                nodes = ["" if d == "0" * 64 else d for d in nodes]
                height = block_height(batch["n"][row].as_py(), most)
                above = [(p["before"], p["after"]) for p in batch["path"][row].as_py()]
                levels = [[*neighbours(nodes, height, i), *above] for i in range(len(items))]
                before, after = zip(*[p for path in levels for p in path]) if height or above else ((), ())
                path = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(items) + 1) * (height + len(above)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
                same = pa.array(np.full(len(items), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(same), items, pa.array([nodes[p] for p in places(height + 1, height)[:len(items)]]),
                     path, batch["tops"].take(same)], ["tree", "item", "digest", "path", "tops"])

    kind = blocks.schema["items"].dataType.elementType.simpleString()
    return blocks.select("tree", "n", "nodes", "items", "path", "tops").mapInArrow(
        leaves, f"tree string, item {kind}, digest string, path {PATH}, tops array<string>")


def _trace(tiers: list[DataFrame], ends: DataFrame, height: int) -> DataFrame:
    """The leaves of all trees with their paths, which go on with what ``ends`` (tree, path, tops) has for the tree."""
    above = None
    for tier in reversed(tiers):
        last = tier.where(F.col("n") <= FAN ** height).select("tree", "block").join(ends, "tree")
        above = last if above is None else above.unionByName(last)
        found = _open(tier.join(above, ["tree", "block"]), height)
        above = found.select("tree", F.expr("item.block") if tier is not tiers[0] else F.lit(0), "path", "tops").toDF(
            "tree", "block", "path", "tops")
    return found


def trace_rows(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build the trees over ``rows`` (source, item, leaf) and give each row the way to the root of the dataset.

    ``leaf`` is the row's digest and ``item`` a struct of whatever else is wanted back; rows of a source are ordered
    by ``item``, then by digest. Sources are ordered by their UTF-8 bytes, a null one first. Returns item, leaf,
    subroot (of the source), root and path; see ``fold``. Repeated rows are leaves of their own. No rows give none.
    Blocks have up to ``height`` levels above their leaves, which changes no result.
    """
    # A prefix keeps a null source apart from an empty one, and before it.
    own = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    tiers = _grow(_number(rows.select(own.alias("tree"), "item", F.col("leaf").alias("digest")), ["item", "digest"]), height)
    tops = None
    for tier in tiers:
        one = tier.where(F.col("n") <= FAN ** height).select(F.lit("").alias("tree"), F.struct("tree").alias("item"), F.col("root").alias("digest"))
        tops = one if tops is None else tops.unionByName(one)
    upper = _grow(_number(tops, ["item"]), height)
    end = upper[-1].select("tree", F.expr(f"cast(array() as {PATH})").alias("path"), F.array("root").alias("tops"))
    ends = _trace(upper, end, height).select("item.tree", "path", F.concat(F.array("digest"), "tops").alias("tops"))
    return _trace(tiers, save_table(ends, "manifest-sources"), height).select(
        "item", F.col("digest").alias("leaf"), F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "path")
