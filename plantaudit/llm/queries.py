"""Named corpus queries: each reads its tables under a folder and applies one operator to all rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantaudit.llm import benchmark_leaks, chat, language, lines, manifest, mixing, ngram_join, page_text, repeats, search
from plantaudit.llm import secret_scan, token_counts, vectors


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_weight(n: int) -> float:
    """Weight of the n-th source: 5, 2, 1 and again."""
    return (5.0, 2.0, 1.0)[n % 3]


def mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document.

    Sources weigh 5, 2, 1 in turn and give at most twice their own words. Columns: doc_id, size,
    source_size, target (words wanted from the document's source), taken (repeats counted).
    """
    plan = mixing.plan_mix(table(spark, root, "documents"), source_weight)
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       F.expr("aggregate(mix.draws, 0L, (n, d) -> n + d.words)").alias("taken"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what the formatted text gives back.

    Columns: conv_id, n_turns and turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 of the text a trainer learns, formatted_chars.
    """
    chats = chat.format_chats(turns).withColumn("read", chat.read_turns(F.col("formatted")))
    written = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = chats.withColumn("learned", chat.learned_text(F.col("segments")))
    return learned.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = table(spark, root, "pages").select("page_id", "url", page_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Columns: doc_id, held_out (kept from learning), lang_pred (und without a letter), score,
    accepted (false if the text is far from all that was learned).
    """
    docs = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.fit(docs.where("not held_out"))
    found = docs.withColumn("found", language.identify(F.col("text"), model))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of words, characters and tokens of every document: doc_id, n_words, n_chars, n_tokens."""
    docs = table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                          token_counts.token_count(F.col("text"), token_counts.load_vocabulary()).alias("n"))
    return counted.select("doc_id", F.col("n.words").alias("n_words"), "n_chars", F.col("n.tokens").alias("n_tokens"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings: vec_id, n_links, component_id, kept."""
    return vectors.link_vectors(table(spark, root, "embeddings"), "vec_id", "embedding")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least nine tenths of their three-word n-grams in common.

    Columns: doc_id, n_shingles, component_id.
    """
    docs = table(spark, root, "documents")
    return ngram_join.group_documents(docs, 3, "0.9").select("doc_id", "n_shingles", "component_id")


@F.arrow_udf(StringType())
def words_sha256(text: pa.Array) -> pa.Array:
    """Hex digest of a text's words joined by single spaces."""
    return pa.array([hashlib.sha256(b" ".join((x.as_py() or "").encode().split())).hexdigest() for x in text])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words and more that earlier ones have.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the words kept).
    """
    docs = table(spark, root, "documents")
    cut = repeats.find_repeats(docs).select(F.col("doc_id").alias("of"), F.col("body").alias("of_body"), "n_removed",
                                            F.sha2("kept", 256).alias("kept_sha256"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("body"), mixing.word_count("text").alias("n_words"),
                        words_sha256("text").alias("sha256"))
    return whole.join(cut, (F.col("doc_id") == F.col("of")) & (F.col("body") == F.col("of_body")), "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in each document: doc_id, item_id, edits, at."""
    found = benchmark_leaks.leaks(F.col("text"), table(spark, root, "benchmark"))
    return table(spark, root, "documents").select("doc_id", F.inline(found))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that repeat, or nearly, those of earlier ones: doc_id, text, n_lines."""
    docs = lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return docs.withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("bigint"))


def received_rows(docs: DataFrame) -> DataFrame:
    """Check documents as a reader received them against the Merkle tree of those that were published.

    ``docs`` are the published documents with ``received``, the text that came. Columns: doc_id; leaf, subroot and
    root of the published rows; proof_sha256, the digest of all siblings on the way to the root; folded_root, where
    the received row leads over these siblings; verified, whether that is the root.
    """
    def leaf(text: str) -> Column:
        return manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    rows = docs.withColumn("leaf", leaf("text")).withColumn(
        "claim", F.when(F.col("received").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(leaf("received")))
    found = manifest.trace_rows(rows.select("source", F.struct("doc_id", "claim").alias("item"), "leaf"))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level.before, level.after)), "")
    return found.select("item.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        manifest.fold(F.col("item.claim"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item: item_id, rank, doc_id, score."""
    return search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), 20)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, to see which ones must be cleaned before training.

    Columns: doc_id; n_assign, n_access and n_hex, the spans of the base rules; base_sha256, a digest of these;
    spans, those of all rules as kind:start:end.
    """
    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    docs = table(spark, root, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    names = [r.kind for r in secret_scan.BASE_RULES]
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = '{k}')")).cast("bigint").alias(f"n_{k}") for k in names]
    base = F.filter("found", lambda s: s.kind.isin(names))
    return docs.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
