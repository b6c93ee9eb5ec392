"""Demand queries over the ``dose_orders`` sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators.smoothing import loess_smooth
from patronlens.plans import demand, sales_review
from patronlens.queries import read_table
from patronlens.sources import sales as src


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dose_orders")


def _indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.with_period_index(demand.monthly_resample(_sales(spark, tables_dir)))


def sales_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.distinct_values(_sales(spark, tables_dir))


def monthly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.monthly_resample(_sales(spark, tables_dir)).select(
        *demand.PANEL_KEYS, "num_trans", "doses", "gross")


def busiest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.busiest_series(_sales(spark, tables_dir)).select("customer_id", "brand", "n", "rank")


def month_period_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indexed(spark, tables_dir).select(*demand.PANEL_KEYS, "t")


def rolling_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.rolling_stock(demand.monthly_resample(_sales(spark, tables_dir))).select(
        "customer_id", "brand", "customer_type", "customer_state", "month", "doses", "doses3")


def series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.series_trend(_indexed(spark, tables_dir)).select(
        "customer_id", "brand", "n", "intercept", "slope", "slope_se", "r2", "sigma")


def series_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    indexed = _indexed(spark, tables_dir)
    fits = demand.series_trend(indexed)
    return demand.horizon_rows(fits, demand.last_period(indexed)).select(
        "customer_id", "brand", F.col("t").cast("int").alias("t"), "yhat")


def brand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.brand_trend(_indexed(spark, tables_dir)).select(
        "brand", "n", "intercept", "slope", "slope_se", "t_value", "p_value")


def _brand_forecast(indexed: DataFrame) -> DataFrame:
    return demand.horizon_rows(demand.brand_trend(indexed), demand.last_period(indexed)).select(
        "brand", F.col("t").cast("int").alias("t"), "yhat")


def brand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _brand_forecast(_indexed(spark, tables_dir))


def actual_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    indexed = _indexed(spark, tables_dir)
    return demand.actual_and_forecast(indexed, _brand_forecast(indexed)).select(
        "brand", F.col("t").cast("int").alias("t"), "kind", "value")


def demand_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.cross_section(_indexed(spark, tables_dir)).select(
        *demand.SERIES_KEYS, "num_periods", "num_trans", "mu_doses", "total_doses",
        F.col("first_t").cast("int").alias("first_t"), F.col("last_t").cast("int").alias("last_t"),
        "last_doses")


def last_quantity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    section = demand.cross_section(_indexed(spark, tables_dir))
    return demand.last_quantity_model(section).coefficients_frame(spark)


def brand_monthly_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span 0.3 smooth of every monthly row's doses against its month, per brand."""
    monthly = demand.monthly_resample(_sales(spark, tables_dir)).withColumn(
        "_day", F.unix_date("month"))
    smooth = loess_smooth(monthly, ["brand"], "_day", "doses", span=0.3)
    return smooth.select("brand", "point", F.date_from_unix_date(F.round("x").cast("int")).alias("month"),
                         "fit", "se", "lower", "upper")


def brand_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of all doses per brand with the linear trend of that share."""
    return demand.brand_share_trend(_indexed(spark, tables_dir))


def brand_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses that customers moved between brands from one year to the next."""
    return sales_review.brand_switches(_sales(spark, tables_dir))
