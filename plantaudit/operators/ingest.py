"""Validation and curation of raw readings (required columns, normalisation, de-duplication)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantaudit import schema as S
from plantaudit.functions.columns import nan_to_null, strip_upper
from plantaudit.sources.tables import bind_by_name, table_path


class MissingColumnsError(ValueError):
    """A source lacks required columns, or has no rows."""


def required_columns_report(df: DataFrame, required: list[str] | None = None) -> list[tuple[str, bool]]:
    """(column_name, present) for each required column, by exact name."""
    required = required or S.REQUIRED_COLUMNS
    present = set(df.columns)
    return [(c, c in present) for c in required]


def require_columns(df: DataFrame, required: list[str] | None = None) -> None:
    """Raise naming every missing required column, or saying the input is empty.

    The emptiness check is a single-row probe (``isEmpty``), not a count.
    """
    missing = [c for c, ok in required_columns_report(df, required) if not ok]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise MissingColumnsError("input has no rows")


def normalise_readings(df: DataFrame) -> DataFrame:
    """Bind by name, trim and upper-case machine_type, turn NaN into NULL in double columns.

    Stateless and row-local: usable on a batch or a stream.
    """
    bound = bind_by_name(df, S.READINGS)
    doubles = {f.name for f in S.READINGS.fields if isinstance(f.dataType, T.DoubleType)}
    cols = []
    for c in bound.columns:
        if c == "machine_type":
            cols.append(strip_upper(c).alias(c))
        elif c in doubles:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return bound.select(*cols)


def clean_readings(df: DataFrame, validate: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The curated readings: normalised, one row per reading_id; with ``columns``, these and reading_id only.

    Naming the columns that are needed keeps the others out of the scan and of the shuffle.

    Redelivered copies are identical in every column, so removing whole-row
    duplicates is exact. ``distinct`` plans as a hash aggregate with map-side
    partial aggregation (copies inside one input split vanish before the
    shuffle); de-duplicating on reading_id alone would need ``first()`` over
    string columns, which Spark plans as a sort-based aggregate.
    """
    if validate:
        require_columns(df)
    return delivered_readings(df, columns).distinct()


def delivered_readings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Like ``clean_readings``, but with redelivered copies."""
    rows = normalise_readings(df)
    if columns is not None:
        rows = rows.select(*[c for c in rows.columns if c == "reading_id" or c in columns])
    return rows


def drop_copies(delivered: DataFrame, key: str = "reading_id") -> DataFrame:
    """The same rows as ``delivered.distinct()``, with less to shuffle where few rows have a copy.

    Keys that occur more than once are noted in a table of 2**24 bits, at most 2**18 rows however many they are,
    which is broadcast. Only rows with a noted key are compared as a whole; all others stay where they are. By equal
    hashes a few rows without a copy are compared too.
    """
    place = F.xxhash64(key)
    word, bit = F.shiftright(place, 6).bitwiseAND(F.lit((1 << 18) - 1)), place.bitwiseAND(F.lit(63)).cast("int")
    again = delivered.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    noted = again.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit")).groupBy(
        "_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = delivered.join(F.broadcast(noted), word == F.col("_word"), "left").withColumn(
        "_again", F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)
    single, rest = (marked.where(x).select(*delivered.columns) for x in (~F.col("_again"), F.col("_again")))
    return single.union(rest.distinct())


def load_clean_readings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return clean_readings(spark.read.parquet(table_path(root, "readings")), columns=columns)


def write_curated(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the curated readings partitioned by UTC day of ts.

    With dynamic partition overwrite only the days present in ``df`` are
    replaced, so a rerun of one delivery is idempotent.
    """
    (df.withColumn("day", F.to_date("ts"))
       .repartitionByRange("day", "reading_id")
       .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
