"""Sales transactions (one row per transaction): reading and normalising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.functions.dates import month_start, strip_blanks

RAW_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("doses", T.DoubleType()),
    T.StructField("gross", T.DoubleType()),
])

COLUMNS = ["customer_id", "brand", "date", "month", "customer_type", "customer_state", "doses", "gross"]


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read the tab-separated extract with a header and the declared schema."""
    return (spark.read.schema(RAW_SCHEMA).option("header", True).option("sep", sep)
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def normalise(sales: DataFrame) -> DataFrame:
    """Brand trimmed and upper-cased (so ``Cevoralin `` is ``CEVORALIN``), plus ``month``."""
    return (sales.withColumn("brand", F.upper(strip_blanks(F.col("brand"))))
            .withColumn("month", month_start(F.col("date"))))


def load_sales(spark: SparkSession, extract_path: str, output_path: str, sep: str = "\t") -> DataFrame:
    """Read the extract, normalise brands and write the typed table partitioned by month.

    Rows are gathered by month first, so a month gets few files; a large month is split.
    """
    typed = normalise(read_delimited(spark, extract_path, sep)).select(*COLUMNS).hint("rebalance", "month")
    typed.write.mode("errorifexists").partitionBy("month").parquet(output_path)
    return spark.read.parquet(output_path).select(*COLUMNS)


def distinct_values(sales: DataFrame) -> DataFrame:
    """Row counts of each distinct brand, customer type and state (NULL kept)."""
    s = normalise(sales)
    stacked = s.select(F.explode(F.array(
        F.struct(F.lit("brand").alias("column"), F.col("brand").alias("value")),
        F.struct(F.lit("customer_type").alias("column"), F.col("customer_type").alias("value")),
        F.struct(F.lit("customer_state").alias("column"), F.col("customer_state").alias("value")),
    )).alias("c")).select("c.*")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
