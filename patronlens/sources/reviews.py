"""Product reviews: JSON-lines reading, field selection and date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.functions.dates import parse_mdy

JSON_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
])
COLUMNS = ["review_id", "overall", "text", "sku", "reviewer_id", "date"]


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines keeping only the declared fields; a missing field is NULL."""
    return spark.read.schema(JSON_SCHEMA).option("mode", "PERMISSIVE").json(path)


def one_row_per_review(raw: DataFrame) -> DataFrame:
    """Repeated rows of one review_id are copies; keep one."""
    return raw.dropDuplicates(["review_id"])


def review_table(raw: DataFrame) -> DataFrame:
    """Renamed fields and the parsed review date, one row per review."""
    return one_row_per_review(raw).select(
        "review_id", "overall", F.col("reviewText").alias("text"), F.col("asin").alias("sku"),
        F.col("reviewerID").alias("reviewer_id"), parse_mdy(F.col("reviewTime")).alias("date"))


def load_reviews(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Read JSON lines and write the review table."""
    review_table(read_json_lines(spark, path)).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).select(*COLUMNS)


def first_reviews(raw: DataFrame, n: int = 2000) -> DataFrame:
    """The first n distinct review ids in stored order (files by name, rows in file order).

    Each review keeps the columns of its first row. Only ids and positions
    are aggregated; the n winners (n is the cap the caller asks for) are
    then joined back to fetch their rows.
    """
    ordered = raw.select("*", F.col("_metadata.file_name").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    firsts = (ordered.groupBy("review_id").agg(F.min(F.struct("_file", "_row")).alias("_pos"))
              .orderBy("_pos").limit(n)
              .select("review_id", F.col("_pos._file").alias("_file"), F.col("_pos._row").alias("_row")))
    return (ordered.join(F.broadcast(firsts), ["review_id", "_file", "_row"])
            .select(*[c for c in raw.columns]))
