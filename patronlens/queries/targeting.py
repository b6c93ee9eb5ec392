"""Ad-targeting queries over the ``ad_campaign`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.plans import targeting as plan
from patronlens.queries import read_table
from patronlens.sources import campaign as src


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.one_row_per_customer(read_table(spark, tables_dir, "ad_campaign"))


def _quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _customers(spark, tables_dir)
    return plan.score_quintiles(customers, plan.cart_total_model(customers))


def treatment_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.treatment_effect(_customers(spark, tables_dir))


def potential_outcome_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.potential_outcome_models(_customers(spark, tables_dir)).select(
        "outcome", "term", "estimate", "std_error", "t_value", "p_value", "r2")


def cart_total_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cart_total_model(_customers(spark, tables_dir)).coefficients_frame(spark, with_fit=True)


def cart_score_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quintiles(spark, tables_dir).select("CUSTID", "CART_TOTAL", "ATTRIB_DISPLAY_AD", "yhat", "quintile")


def quintile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.quintile_profile(_quintiles(spark, tables_dir)).select("quintile", "n", "mean_cart_total")


def target_top_quintile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.target_top_quintile(_quintiles(spark, tables_dir)).select("CUSTID", "quintile", "new_target")


def target_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = plan.target_group_mean(plan.target_top_quintile(_quintiles(spark, tables_dir)))
    return plan.target_group_frame(spark, fit)


def budget_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.budget_allocation(_quintiles(spark, tables_dir)).select(
        "quintile", "attributed", "n", "share", "spend")


def segment_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    quintiles = _quintiles(spark, tables_dir)
    value = plan.target_group_mean(plan.target_top_quintile(quintiles)).estimate[0]
    return plan.segment_roi(quintiles, plan.budget_allocation(quintiles), value)


def uplift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True mean ad effect and observed assigned-minus-control uplift per income decile."""
    return plan.uplift_by_decile(_customers(spark, tables_dir)).select(
        "decile", "n", "mean_effect", "n_assigned", "mean_assigned", "mean_control", "observed_uplift")


def ad_test_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display ad's effect on cart total, and whether both groups were alike beforehand."""
    return plan.ad_test_readout(_customers(spark, tables_dir))
