"""Whole jobs over the raw tables; each writes into a fresh folder under the shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.plans import jobs
from patronlens.queries import read_table
from patronlens.session import fresh_path


def churn_clv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.churn_clv_job(spark, read_table(spark, tables_dir, "purchases"), fresh_path(spark, "churn-clv"))


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.demand_forecast_job(spark, read_table(spark, tables_dir, "dose_orders"),
                                    fresh_path(spark, "demand-forecast"))


def ad_targeting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ad_targeting_job(spark, read_table(spark, tables_dir, "ad_campaign"),
                                 fresh_path(spark, "ad-targeting"))


def review_mining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.review_mining_job(spark, read_table(spark, tables_dir, "product_reviews"),
                                  read_table(spark, tables_dir, "stop_terms"), fresh_path(spark, "review-mining"))


def cross_sell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cross_sell_job(spark, read_table(spark, tables_dir, "dose_orders"), fresh_path(spark, "cross-sell"))


def demand_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.demand_backtest_job(spark, read_table(spark, tables_dir, "dose_orders"), fresh_path(spark, "demand-backtest"))


def churn_clv_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.churn_clv_backtest_job(spark, read_table(spark, tables_dir, "purchases"), fresh_path(spark, "churn-backtest"))


def uplift_targeting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.uplift_targeting_job(spark, read_table(spark, tables_dir, "ad_campaign"), fresh_path(spark, "uplift-targeting"))


def sales_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.sales_change_job(spark, read_table(spark, tables_dir, "dose_orders"), fresh_path(spark, "sales-change"))


def retention_offer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.retention_offer_job(spark, read_table(spark, tables_dir, "purchases"), fresh_path(spark, "retention-offer"))


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.customer_segments_job(spark, read_table(spark, tables_dir, "purchases"), fresh_path(spark, "customer-segments"))


def stock_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stock_plan_job(spark, read_table(spark, tables_dir, "dose_orders"), fresh_path(spark, "stock-plan"))
