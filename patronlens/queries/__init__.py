"""Table-level entry points: each reads the raw tables from a folder and
returns one result DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
parquet table per name (``purchases.parquet``, ``dose_orders.parquet``, ...).
Reference SQL for a query, where its result can be stated in plain SQL over
the same tables, sits beside the code as ``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` beside the query code, or None."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
