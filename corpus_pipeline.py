"""From raw documents to a training mix, in stages that are each written and read again.

Every stage takes (spark, docs, sf_dir), ``docs`` being what the stage before kept, and returns a
DataFrame. All but the last return the columns of the documents table. The last returns a row each time
a document is taken into the mix, with its place there in the struct ``draw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantaudit.llm import benchmark_leaks, language, lines, mixing, ngram_join
from plantaudit.llm.queries import source_weight, table
from plantaudit.llm.shared import save_table


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of 8 MB at most, as these share the executors' memory with Spark."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or far from every language learned from the labels; fill in missing labels."""
    bound_batches(spark)
    model = language.fit(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(F.col("text"), model).alias("found"))
    lang = F.coalesce("doc.lang", "found.lang")
    return found.where("found.accepted").withColumn("doc", F.col("doc").withField("lang", lang)).select("doc.*")


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and drop documents of which nothing is left."""
    left = lines.drop_repeated_lines(docs).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word n-grams."""
    bound_batches(spark)
    return ngram_join.keep_one_of_each(docs, size=5, alike="0.8")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    bound_batches(spark)
    found = benchmark_leaks.leaks(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw one and a half times the words that are left, sources weighing 5, 2, 1 in turn."""
    bound_batches(spark)
    return mixing.mix_sources(docs, source_weight)


STAGES = [
    ("known_language", known_language),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("without_benchmark", without_benchmark),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
