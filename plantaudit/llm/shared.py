"""Steps that several text operators share: tables in the shared folder and connected groups."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantaudit.session import fresh_folder
from plantaudit.sources import store

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and return a frame reading it.

    Later steps read the files instead of repeating the work, also after executors are lost.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def drop_table(table: DataFrame) -> None:
    """Delete the files of a table made by ``save_table`` that nothing reads any more."""
    store.delete(table.sparkSession, _FOLDERS.pop(table))


def join_keys(rows: DataFrame, values: DataFrame, keys: list[str], common: int = 2000) -> DataFrame:
    """Inner join of two written tables, however many rows share a key.

    ``values`` has one row a key, with the number ``n`` of ``rows`` that have it. Keys with over 1/``common``
    of all rows are fewer than ``common``, so these are broadcast and their rows stay in place. The other
    rows are shuffled by key.
    """
    often = F.col("n") * common > rows.count()
    hot, rest = F.broadcast(values.where(often).drop("n")), values.where(~often).drop("n")
    return rows.join(hot, keys).unionByName(rows.join(hot.select(keys), keys, "left_anti").join(rest, keys))


def likely_in(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is not in the one column of ``ids``, before a join shuffles them.

    Ids are noted in a table of 2**24 bits, at most 2**18 rows whatever the number of ids, which is
    broadcast. Every row that has its id in ``ids`` stays; a few others do too, by equal hashes.
    """
    def word(x: Column) -> Column:
        return F.shiftright(F.xxhash64(x), 6).bitwiseAND(F.lit((1 << 18) - 1))

    def bit(x: Column) -> Column:
        return F.xxhash64(x).bitwiseAND(F.lit(63)).cast("int")

    one = F.col(ids.columns[0])
    noted = ids.select(word(one).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(one)).alias("_bit"))
    noted = noted.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(noted), word(key) == F.col("_word")).where(F.getbit("_bits", bit(key)) == 1).drop(
        "_word", "_bits")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node it can reach.

    ``edges`` has columns a and b. Returns node, component for every node with an edge to another.
    Alternates large-star and small-star steps, which turn any graph into stars around each
    component's smallest node in a few passes; a node with many edges is handled by partial
    minima and a join, never gathered into one task. Each pass replaces the table of the one before.
    """
    edges = save_table(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        before, edges = edges, save_table(
            small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "stars")
        drop_table(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
