"""Item-level purchase extract: reading, day validation and the typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.functions.dates import elapsed_week, month_start, parse_ymd, with_ymd_day, year_start
from patronlens.session import fresh_path, open_partitions

RAW_SCHEMA = T.StructType([
    T.StructField("custKey", T.LongType()),
    T.StructField("dtKey", T.StringType()),
    T.StructField("gross", T.DoubleType()),
])

# Years of purchases that one task writes side by side.
OPEN_YEARS = 20


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited extract with a header and the declared schema.

    ``dtKey`` stays text so that leading blanks and junk survive to
    validation. A gzipped file is one task; extracts of many files spread the work.
    """
    return (spark.read.schema(RAW_SCHEMA)
          .option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))


def with_day(df: DataFrame) -> DataFrame:
    """Add ``purchase_day``: the parsed day, NULL when dtKey is invalid."""
    return with_ymd_day(df, "dtKey", "purchase_day")


def calendar_bounds(rows: DataFrame) -> DataFrame:
    """One-row table: ``_d0``, 1 January of the earliest valid day's year, and
    ``today``, the week of the latest valid day (the largest week present).

    Only the distinct ``dtKey`` texts are parsed: a purchase day takes one of
    a few thousand values however many rows there are, so the map-side
    distinct leaves almost nothing to parse, and the rows themselves are
    parsed once, in the pass that aggregates them. Week origin and latest
    week come from this same subtree, so a plan that needs both computes it
    once (Spark reuses the exchange).
    """
    days = with_day(rows.select("dtKey").distinct())
    first_last = days.agg(F.min("purchase_day").alias("_first"), F.max("purchase_day").alias("_last"))
    d0 = year_start(F.col("_first"))
    return first_last.select(d0.alias("_d0"), elapsed_week(F.col("_last"), d0).alias("today"))


def week_origin(rows: DataFrame) -> DataFrame:
    """One-row table: 1 January of the year of the earliest valid day."""
    return calendar_bounds(rows).select("_d0")


def latest_week(rows: DataFrame) -> DataFrame:
    """One-row table with ``today``, the largest week of the purchases."""
    return calendar_bounds(rows).select("today")


def with_week(dated: DataFrame, origin: str | Column | None = None) -> DataFrame:
    """Add ``week``: 7-day blocks from the origin, week 1 holding the origin.

    Without an explicit origin it is 1 January of the earliest valid day's
    year, attached as a broadcast one-row table.
    """
    if origin is None:
        return (dated.crossJoin(F.broadcast(week_origin(dated)))
                .withColumn("week", elapsed_week(F.col("purchase_day"), F.col("_d0"))).drop("_d0"))
    d0 = F.to_date(F.lit(origin)) if isinstance(origin, str) else origin
    return dated.withColumn("week", elapsed_week(F.col("purchase_day"), d0))


def dated_purchases(raw: DataFrame, origin: str | None = None) -> DataFrame:
    """Every row with ``purchase_day`` and ``week``, both NULL for an invalid day.

    Aggregations over this table drop the NULL-day group afterwards (see
    ``weekly_panel``), which keeps the day parse to one evaluation per row.
    """
    return with_week(with_day(raw.select("custKey", "dtKey", "gross")), origin)


def valid_purchases(raw: DataFrame, origin: str | None = None) -> DataFrame:
    """Rows with a valid day, with ``purchase_day`` and ``week``; repeats kept."""
    return dated_purchases(raw, origin).where(F.col("purchase_day").isNotNull())


def split_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchases and quarantined rows (invalid day, unchanged)."""
    return _split_dated(with_day(raw))


def _split_dated(dated: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = dated.agg(year_start(F.min("purchase_day")).alias("_d0"))
    valid = (dated.where(F.col("purchase_day").isNotNull()).crossJoin(F.broadcast(first))
             .withColumn("week", elapsed_week(F.col("purchase_day"), F.col("_d0"))))
    typed = valid.select(
        "custKey", "purchase_day",
        F.year("purchase_day").alias("year"), F.month("purchase_day").alias("month"),
        month_start(F.col("purchase_day")).alias("month_start"), "week", "gross")
    quarantine = dated.where(F.col("purchase_day").isNull()).drop("purchase_day")
    return typed, quarantine


def load_purchases(spark: SparkSession, extract_path: str, output_path: str,
                   sep: str = "\t") -> DataFrame:
    """Read the delimited extract, validate days and write the typed table.

    Writes ``{output_path}/purchases`` (parquet, partitioned by year so later
    jobs prune by time) and ``{output_path}/quarantine``; returns the typed
    table as read back. The extract is read and its days are parsed once, into a
    table in the shared folder from which both are written.
    """
    staged = fresh_path(spark, "purchases-dated")
    with_day(read_delimited(spark, extract_path, sep)).write.parquet(staged)
    typed, quarantine = _split_dated(spark.read.parquet(staged))
    with open_partitions(spark, OPEN_YEARS):
        typed.write.mode("errorifexists").partitionBy("year").parquet(f"{output_path}/purchases")
    quarantine.write.mode("errorifexists").parquet(f"{output_path}/quarantine")
    back = spark.read.parquet(f"{output_path}/purchases")
    return back.select("custKey", "purchase_day", F.col("year").cast("int").alias("year"),
                       "month", "month_start", "week", "gross")


def purchases_profile(raw: DataFrame) -> DataFrame:
    """Shape and date range of the raw extract, every row counted."""
    dated = with_day(raw)
    day = F.col("purchase_day")
    return dated.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.count_distinct("custKey").alias("n_customers"),
        F.count_if(day.isNull()).alias("n_invalid_day"),
        F.count_if(F.col("gross").isNull()).alias("n_null_gross"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def sample_customers(raw: DataFrame, fraction: float = 0.10, seed: int = 20160101) -> DataFrame:
    """Keep each customer with probability ``fraction``, with all its rows.

    The decision is a seeded 64-bit hash of the key, so it is a plain filter
    (no shuffle, no join) and gives the same sample on any cluster.
    """
    return raw.where(unit_hash(seed, F.col("custKey")) < F.lit(fraction))


def unit_hash(seed: int, *cols: Column) -> Column:
    """Seeded hash of the columns, spread uniformly over [0, 1) with 53 bits."""
    scale = 2 ** 53
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(scale)) / F.lit(float(scale))


def write_csv_extract(df: DataFrame, path: str, sep: str = ",") -> None:
    """Delimited text with a header that reads back to the same values.

    NULL is an empty field and an empty string is a quoted one; blanks around
    values are kept, so ``" 20180714"`` survives the round trip.
    """
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
