"""Mix documents of several sources so that each source supplies its target share of words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from plantaudit.llm import words
from plantaudit.session import cut_lineage

BLOCKS = 4096


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    return words.count_words(text)


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size, the excess is reshared by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left = max(0.0, left - sum(targets[i] for i in full))
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide each source's block quota exactly among shards of equal size; returns shards x sources.

    A tree halves the shards again and again. At each node the left half draws its blocks from the
    node's pool without replacement (multivariate hypergeometric) and the right half gets the rest.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    pool = int(quotas.sum())
    take = rng.multivariate_hypergeometric(quotas, round(pool * left / shards), method="marginals")
    return np.vstack([split_quotas(take, left, rng), split_quotas(quotas - take, shards - left, rng)])


def plan_mix(docs: DataFrame, weights: Callable[[int], float], share: float = 1.5, most: float = 2.0,
             shards: int = 64, seed: int = 17) -> DataFrame:
    """Decide how often, and into which output shard, each document of ``docs`` goes.

    Needs doc_id, text and source. ``weights`` gives the weight of the n-th source, ordered by code
    point with null last. The mix holds ``share`` times the words of all documents, and no source
    more than ``most`` times its own. Adds a struct column ``mix``: size (words of the text),
    source_size, target and draws, an array with one entry for each time the document is taken
    (shard, copy, position in the shard, words taken).

    Each source's documents are dealt by a seeded hash into blocks, whose order is thereby a random
    permutation. Whole blocks are drawn; in the last block documents are taken in hash order, and the
    last of them in part, so that a source's words meet its target. A splitting tree fixes how many
    blocks of each source every shard gets; shards get disjoint runs of the permuted blocks.

    Null text has size 0 and is never drawn; a null doc_id is hashed like a value. Repeated rows are
    dealt alike. One row a source reaches the driver and is broadcast; the tree takes up to 80,000
    sources. A column of ``docs`` named mix is replaced; others may have any name.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    block = F.shiftrightunsigned(key, 52).cast("int")
    bare = docs.select(F.col("source").alias("of"), key.alias("key"), block.alias("block"), "text")
    blocks = cut_lineage(bare.groupBy("of", "block").agg(F.sum(word_count("text")).alias("size")))
    sources = blocks.groupBy("of").agg(F.sum("size").alias("size")).toArrow().to_pylist()
    sources.sort(key=lambda r: (r["of"] is None, (r["of"] or "").encode()))
    sizes = [r["size"] for r in sources]
    targets = water_fill(sizes, [weights(i) for i in range(len(sources))], share * sum(sizes), most)
    deals = []
    for r, target in zip(sources, targets, strict=True):
        copies, rest = divmod(round(target), r["size"]) if r["size"] else (0, 0)
        deals.append((r["of"], r["size"], target, copies, rest))
    deals = spark.createDataFrame(deals, "of string, source_size bigint, target double, copies int, rest bigint")

    # The block in which a source's last pass ends, then the document in that block.
    cut_block = _cut(blocks, deals, "block").select("of", F.col("block").alias("cut_block"), F.col("left").alias("rest"))
    cut_block = cut_lineage(cut_block)
    at_cut = (bare.join(F.broadcast(cut_block.select(F.col("of").alias("cut_of"), "cut_block")),
                        F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("block") == F.col("cut_block")))
              .groupBy("of", "key").agg(F.sum(word_count("text")).alias("size"), F.count("*").alias("ties")))
    cut_key = _cut(at_cut, cut_block, "key").select(
        "of", F.col("key").alias("cut_key"), F.expr("left div ties").alias("cut_words"))

    last = {r["of"]: r["cut_block"] + 1 for r in cut_block.select("of", "cut_block").toArrow().to_pylist()}
    quotas = np.array([r["copies"] * BLOCKS + last.get(r["of"], 0) for r in deals.toArrow().to_pylist()], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)
    ends = spark.createDataFrame([(r["of"], ends[:, i].tolist()) for i, r in enumerate(sources)],
                                 "of string, ends array<bigint>")
    for more in (cut_block.drop("rest"), cut_key, ends):
        more = more.withColumnRenamed("of", "more_of")
        deals = deals.join(more, F.col("of").eqNullSafe(F.col("more_of")), "left").drop("more_of")
    return _draws(docs, cut_lineage(deals), key, block)


def _cut(parts: DataFrame, deals: DataFrame, by: str) -> DataFrame:
    """The part of each source, in order of ``by``, in which its ``rest`` words end, and the words left for it."""
    deals = deals.where("rest > 0").select(F.col("of").alias("deal_of"), "rest")
    upto = F.sum("size").over(Window.partitionBy("of").orderBy(by))
    return (parts.join(F.broadcast(deals), F.col("of").eqNullSafe(F.col("deal_of"))).withColumn("upto", upto)
            .where("upto >= rest and upto - size < rest").withColumn("left", F.expr("rest - (upto - size)")))


def _draws(docs: DataFrame, deals: DataFrame, key: Column, block: Column) -> DataFrame:
    """Join each document with its source's deal, keeping the document's own columns apart."""
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("src"),
                       key.alias("key"), block.alias("block"), word_count("text").alias("size"))
    last = (F.when(F.col("block") < F.col("cut_block"), F.col("size"))
            .when((F.col("block") > F.col("cut_block")) | F.col("cut_block").isNull(), 0)
            .when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    draw = F.expr(f"""filter(transform(sequence(0, copies), c -> struct(
        cast(aggregate(ends, 0, (n, e) -> n + if(e <= c * {BLOCKS}L + block, 1, 0)) as int) as shard, c as copy,
        xxhash64(key, c) as position, if(c < copies, size, last) as words)), d -> d.words > 0)""")
    return (kept.join(F.broadcast(deals), F.col("src").eqNullSafe(F.col("of"))).withColumn("last", last.cast("bigint"))
            .select("doc.*", F.struct("size", "source_size", "target", draw.alias("draws")).alias("mix")))


def mix_sources(docs: DataFrame, weights: Callable[[int], float], share: float = 1.5, most: float = 2.0,
                shards: int = 64, seed: int = 17) -> DataFrame:
    """The mixed corpus: one row each time a document is taken, dealt to shards and shuffled in each.

    Columns are those of ``docs`` plus a struct ``draw`` (shard, copy, position, words). See
    ``plan_mix`` for how documents are drawn. ``words`` is below the document's size only for the
    one document of a source at which its target is met; a trainer reads that many of its words.
    """
    plan = plan_mix(docs, weights, share, most, shards, seed)
    own = [F.col(f"`{c}`") for c in plan.columns if c.lower() not in ("mix", "draw")]
    rows = plan.select(*own, F.explode("mix.draws").alias("draw"))
    return rows.repartition(F.col("draw.shard")).sortWithinPartitions("draw.shard", "draw.position")
