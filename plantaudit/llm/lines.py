"""Remove lines that repeat or nearly repeat earlier lines, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.shared import connected_groups, drop_table, likely_in, save_table

# Constants that reorder hashes by exclusive or. Their first four bits differ, so each looks for its least hash elsewhere.
ORDERS = tuple((n - 6 << 60) + (0x9E3779B97F4A7C15 * (n + 1) & (1 << 60) - 1) for n in range(12))
# Which two of the least hashes make up each key, so that each hash is in two keys.
KEY_PARTS = tuple((n, (n + step) % 12) for step in (1, 5) for n in range(step > 1, 12, 2))
BLOCK = 2000  # lines of a band that one task compares with each other

# Words of a line, with an empty one as its start. Words of over 20 characters, as in scripts without spaces, are
# taken as all their runs of three characters.
PIECES = (
    r"if(normal rlike '(^|\\s)\\S{21}', flatten(transform(split(concat(' ', normal), ' '), w -> if(length(w) <= 20, array(w), "
    "flatten(transform(array(split(w, '')), c -> transform(c, (x, i) -> concat_ws('', x, get(c, i + 1), get(c, i + 2)))))))), "
    "split(concat(' ', normal), ' '))")


# The words of a line, those of over 20 characters as single characters, each written as one of 16,384 letters by its
# hash. An edit distance between such strings is one in words.
LETTERS = (
    r"decode(unhex(array_join(transform(if(normal rlike '(^|\\s)\\S{21}', flatten(transform(split(normal, ' '), "
    "w -> if(length(w) <= 20, array(w), split(w, '')))), split(normal, ' ')), "
    "w -> hex(19968 + (xxhash64(w) & 16383))), '')), 'UTF-16BE')")


def least_hashes(texts: DataFrame) -> DataFrame:
    """For each line of ``texts`` (key, normal): key, and in ``m0`` and so on the least hash of its word pairs in each order."""
    words = texts.select("key", F.expr(PIECES).alias("words"))
    pairs = words.select("key", F.explode(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))).alias("p"))
    return pairs.select("key", F.xxhash64("p.a", "p.b").alias("pair")).groupBy("key").agg(
        *[F.min(F.expr(f"pair ^ {order}L")).alias(f"m{n}") for n, order in enumerate(ORDERS)])


def _shared(bands: DataFrame, by: str = "key") -> DataFrame:
    """``bands`` (key, band, and others) without bands that have one value of ``by`` only; adds ``head``, the least, and ``n``."""
    bands = bands.repartition("band")
    heads = bands.groupBy("band").agg(F.min(by).alias("head"), F.max(by).alias("last"), F.count("*").alias("n"))
    return bands.join(heads.where("head <> last").drop("last").hint("shuffle_hash"), "band")


def find_links(long: DataFrame, alike: float) -> DataFrame:
    """Pairs a, b of keys that connect the lines of ``long`` (key, normal) with an edit similarity of ``alike`` or more."""
    marks = least_hashes(long)
    keys = F.array(*[F.xxhash64(F.lit(n), f"m{i}", f"m{j}") for n, (i, j) in enumerate(KEY_PARTS)])
    met = save_table(_shared(marks.select("key", F.explode(keys).alias("band"))), "line-bands")
    # Lines that share no band with another one are not needed from here on.
    letters = save_table(likely_in(long, F.col("key"), met.select("key").distinct()).select(
        "key", F.expr(LETTERS).alias("letters")).distinct(), "line-letters")

    def alike_only(pairs: DataFrame) -> DataFrame:
        most = F.expr(f"int(floor(greatest(length(x), length(y)) * {1 - alike:.9f}))")
        pairs = pairs.distinct().join(letters.toDF("a", "x"), "a").join(letters.toDF("b", "y"), "b").withColumn("most", most)
        near = pairs.where("abs(length(x) - length(y)) <= most and levenshtein(x, y, most) >= 0")
        return save_table(near.select("a", "b"), "line-links")

    # First each line is compared with one of its own band. That joins most of a large group.
    links = alike_only(met.where("key <> head").select(F.col("head").alias("a"), F.col("key").alias("b")))

    # Then one line of each group that is left in a band is compared with those of the other groups.
    of = F.coalesce("component", "key").alias("of")
    least = met.join(_members(links), "key", "left").groupBy("band", of).agg(F.min("key").alias("key"), F.count("*").alias("lines"))
    left = save_table(_shared(least), "line-groups")
    links = links.union(alike_only(possible_pairs(left, letters, alike)))

    # Where groups stay apart, other lines of theirs may still be alike. These are all compared.
    apart = met.drop("head", "n").join(left.where("lines > 1").select("band").distinct(), "band", "left_semi")
    if not apart.isEmpty():
        rest = save_table(_shared(apart.join(_members(links), "key", "left").select("band", "key", of), "of"), "line-rest")
        links = links.union(alike_only(possible_pairs(rest, letters, alike)))
        drop_table(rest)
    for table in (met, letters, left):
        drop_table(table)
    return links


def _members(links: DataFrame) -> DataFrame:
    return connected_groups(links).withColumnRenamed("node", "key")


def possible_pairs(bands: DataFrame, letters: DataFrame, alike: float) -> DataFrame:
    """All pairs a, b of keys that share a band of ``bands`` (band, key, of, n), differ in ``of`` and may be alike by length and words.

    Each word sets one of 256 bits. An edit changes two bits at most, so lines that differ in more are not alike. Pairs
    that this rules out are never written. Bands of any size are compared in full: the lines of a large one are dealt
    into blocks, and each two blocks meet in a group of their own.
    """
    bits = [f"aggregate(words, 0L, (bits, w) -> if((w >> 6 & 3) = {i}, bits | shiftleft(1L, w & 63), bits)) as w{i}" for i in range(4)]
    marks = likely_in(letters, F.col("key"), bands.select("key")).selectExpr(
        "key", "length(letters) as size", f"int(floor(length(letters) * {1 - alike:.9f})) as most",
        "transform(split(letters, ''), c -> ascii(c)) as words").selectExpr("key", "size", "most", *bits)
    marks = save_table(marks, "line-marks")
    dealt = bands.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    dealt = dealt.select("band", "key", "of", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).join(marks, "key").select(
        "band", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "key", "of", *marks.columns[1:])
    pairs = dealt.alias("a").join(dealt.alias("b"), F.expr(
        "a.band = b.band and a.p = b.p and a.q = b.q and if(a.p = a.q, a.key < b.key, a.own < b.own) and a.of <> b.of "
        "and abs(a.size - b.size) <= greatest(a.most, b.most) and "
        + " + ".join(f"bit_count(a.w{i} ^ b.w{i})" for i in range(4)) + " <= 2 * greatest(a.most, b.most)"))
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))


def find_repeated_lines(docs: DataFrame, min_chars: int = 10, alike: float = 0.8) -> DataFrame:
    """For each text of ``docs`` (doc_id, text) with lines to drop: doc_id, body, gone (line numbers from 0).

    Case and spaces at the ends of lines don't count. Equal lines are linked whatever their length, but blank ones
    always stay. Lines of ``min_chars`` characters and more are also linked if their edit distance, counted in
    words, is at most 1 - ``alike`` of the longer one; words of over 20 characters count by character. Of each connected group of lines the first by doc_id and line number
    stays, all others go. ``body`` is xxhash64 of the text, which tells rows of one doc_id apart; rows that
    repeat wholly keep and lose the same lines. Null doc_ids come first.

    Lines are candidates if they share a band, made of two least hashes of their word pairs; these are compared. A few near-equal lines share no band and are missed.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    keyed = (docs.select("doc_id", F.xxhash64("text").alias("body"),
                         F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "raw"))
             .where(F.col("raw").rlike(r"\S"))
             .select("doc_id", "body", "line", F.trim("raw").alias("normal")).withColumn("key", F.xxhash64("normal")))
    links = find_links(keyed.where(F.length("normal") >= min_chars).select("key", "normal"), alike)

    groups = connected_groups(links).withColumnRenamed("node", "key")
    placed = keyed.select("doc_id", "body", "line", "key").join(groups, "key", "left").select(
        "doc_id", "body", "line", F.coalesce("component", "key").alias("group"))
    at = F.struct("doc_id", "line", "body")
    first = placed.groupBy(F.col("group").alias("of")).agg(F.min(at).alias("first"), F.max(at).alias("last")).where(
        "first <> last")
    return (placed.join(first, F.col("group") == F.col("of")).where(~at.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "body").agg(F.collect_set("line").alias("gone")))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the lines that ``find_repeated_lines`` lists cut from ``text``; null texts stay null."""
    gone = find_repeated_lines(docs, **options).select(F.col("doc_id").alias("of"), F.col("body").alias("of_body"), "gone")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    return (rows.join(gone, F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("doc.text") == F.col("of_body")), "left")
            .withColumn("doc", F.col("doc").withField("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)))
            .select("doc.*"))
