"""Display-ad campaign table: one row per customer with potential outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("CUSTID", T.LongType()),
    T.StructField("CART_TOTAL", T.DoubleType()),
    T.StructField("CART_TOTAL_Y0", T.DoubleType()),
    T.StructField("CART_TOTAL_Y1", T.DoubleType()),
    T.StructField("ASSIGNED_DISPLAY_AD", T.IntegerType()),
    T.StructField("ATTRIB_DISPLAY_AD", T.IntegerType()),
    T.StructField("PREVIOUS_CHECKOUTS", T.IntegerType()),
    T.StructField("PAGE_VIEWS", T.IntegerType()),
    T.StructField("PRODUCT_VIEWS", T.IntegerType()),
    T.StructField("ESTIMATED_INCOME_DECILE", T.IntegerType()),
])
COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated file with a header, read with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).option("header", True).option("nullValue", "NA").csv(path)


def one_row_per_customer(campaign: DataFrame) -> DataFrame:
    """Drop repeated customer rows (copies of one another) by CUSTID."""
    return campaign.dropDuplicates(["CUSTID"])


def valid_flags() -> F.Column:
    """Both ad flags are 0/1 and an attribution implies an assignment."""
    a, b = F.col("ASSIGNED_DISPLAY_AD"), F.col("ATTRIB_DISPLAY_AD")
    return F.coalesce(a.isin(0, 1) & b.isin(0, 1) & ~((b == 1) & (a == 0)), F.lit(False))


def with_effect(campaign: DataFrame) -> DataFrame:
    return campaign.withColumn("CART_EFFECT", F.col("CART_TOTAL_Y1") - F.col("CART_TOTAL_Y0"))


def split_campaign(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid customers (one row each, with CART_EFFECT) and quarantined rows."""
    flagged = raw.withColumn("_ok", valid_flags())
    good = with_effect(one_row_per_customer(flagged.where("_ok").drop("_ok")))
    return good.select(*COLUMNS, "CART_EFFECT"), flagged.where(~F.col("_ok")).drop("_ok")


def load_campaign(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Read the CSV, validate flags, de-duplicate and write the customer table."""
    good, bad = split_campaign(read_csv(spark, path))
    good.write.mode("errorifexists").parquet(f"{output_path}/campaign")
    bad.write.mode("errorifexists").parquet(f"{output_path}/quarantine")
    return spark.read.parquet(f"{output_path}/campaign")
