"""The end-to-end jobs, each writing its result tables to one folder.

A job computes its shared intermediate once, writes it as a table under the
output folder and reads it back: later steps (labels, model fit, scoring)
then start from stored data instead of recomputing the lineage, and a lost
executor only costs the step it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.plans import backtests, churn, cross_selling, demand, retention_offer, reviews, sales_review, segments, stock, targeting
from patronlens.sources import campaign as campaign_src
from patronlens.sources import purchases as purchase_src
from patronlens.sources import reviews as review_src


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def churn_clv_job(spark: SparkSession, purchases: DataFrame, output_dir: str) -> DataFrame:
    """Purchases → weekly panel → churn labels → logistic model → value per customer.

    Writes ``panel``, ``model``, ``metrics`` and ``customers``; returns the
    customer table (labels, remaining life, alive probability and CLV).
    """
    dated = purchase_src.dated_purchases(purchases)
    features = churn.training_panel(churn.customer_week_features(
        churn.weekly_panel(dated), purchase_src.latest_week(purchases)))
    split = _stage(churn.train_test_split(features), f"{output_dir}/panel")
    fit = churn.fit_churn_model(split)
    fit.coefficients_frame(spark).write.mode("errorifexists").parquet(f"{output_dir}/model")
    scores = churn.score_rows(split.where(F.col("split") == "test"), fit)
    churn.classification_metrics(scores).write.mode("errorifexists").parquet(f"{output_dir}/metrics")
    customers = churn.remaining_lifetime(churn.customer_table(split))
    alive = churn.alive_probability(split, fit)
    result = (churn.future_clv(customers, alive)
              .join(customers.select("custKey", "first_week", "last_week", "lifetime", "currentperiod",
                                     "npurchases", "muperiod", "sdperiod", "histvalue",
                                     churn.fixed_label().alias("churned_fixed"),
                                     churn.adaptive_label().alias("churned_adaptive")), "custKey"))
    return _stage(result, f"{output_dir}/customers")


def demand_forecast_job(spark: SparkSession, sales: DataFrame, output_dir: str) -> DataFrame:
    """Sales → monthly panel → series and brand trends → forecasts → cross-section model.

    Writes ``panel``, ``series_trend``, ``series_forecast``, ``brand_trend``,
    ``brand_forecast``, ``cross_section`` and ``cross_section_model``;
    returns the brand forecasts.
    """
    indexed = _stage(demand.with_period_index(demand.monthly_resample(sales)), f"{output_dir}/panel")
    last = demand.last_period(indexed)
    series = _stage(demand.series_trend(indexed), f"{output_dir}/series_trend")
    demand.horizon_rows(series, last).select("customer_id", "brand", "t", "yhat").write.parquet(
        f"{output_dir}/series_forecast")
    brands = _stage(demand.brand_trend(indexed).select(
        "brand", "n", "intercept", "slope", "slope_se", "t_value", "p_value"), f"{output_dir}/brand_trend")
    forecast = _stage(demand.horizon_rows(brands, last).select("brand", "t", "yhat"),
                      f"{output_dir}/brand_forecast")
    section = _stage(demand.cross_section(indexed), f"{output_dir}/cross_section")
    demand.last_quantity_model(section).coefficients_frame(spark).write.parquet(
        f"{output_dir}/cross_section_model")
    return forecast


def ad_targeting_job(spark: SparkSession, campaign: DataFrame, output_dir: str) -> DataFrame:
    """Campaign → outcome models → quintiles → audience → budget → return on spend.

    Writes ``outcome_models``, ``cart_model``, ``quintiles``, ``budget`` and
    ``roi``; returns the return-on-spend row.
    """
    customers = campaign_src.one_row_per_customer(campaign)
    targeting.potential_outcome_models(customers).write.parquet(f"{output_dir}/outcome_models")
    fit = targeting.cart_total_model(customers)
    fit.coefficients_frame(spark, with_fit=True).write.parquet(f"{output_dir}/cart_model")
    quintiles = _stage(targeting.target_top_quintile(targeting.score_quintiles(customers, fit)),
                       f"{output_dir}/quintiles")
    budget = _stage(targeting.budget_allocation(quintiles), f"{output_dir}/budget")
    value = targeting.target_group_mean(quintiles).estimate[0]
    return _stage(targeting.segment_roi(quintiles, budget, value), f"{output_dir}/roi")


def review_mining_job(spark: SparkSession, raw_reviews: DataFrame, stop_terms: DataFrame,
                      output_dir: str) -> DataFrame:
    """Reviews → stem counts → trend, sentiment, product shares and key terms.

    Writes ``stems``, ``term_trend``, ``nb_model``, ``sentiment``,
    ``product_share`` and ``keyness``; returns the keyness extremes.
    """
    table = _stage(review_src.review_table(raw_reviews), f"{output_dir}/reviews")
    stems = _stage(reviews.stemmed_terms(reviews.document_terms(table, stop_terms)), f"{output_dir}/stems")
    reviews.term_trend(table, stems).write.parquet(f"{output_dir}/term_trend")
    model = _stage(reviews.naive_bayes_fit(table, stems), f"{output_dir}/nb_model")
    reviews.naive_bayes_predict(table, stems, model).write.parquet(f"{output_dir}/sentiment")
    reviews.product_positive_share(table).write.parquet(f"{output_dir}/product_share")
    scores = _stage(reviews.keyness(table, stems), f"{output_dir}/keyness")
    return _stage(reviews.keyness_extremes(scores), f"{output_dir}/keyness_extremes")


def cross_sell_job(spark: SparkSession, sales: DataFrame, output_dir: str) -> DataFrame:
    """Sales → brands per customer → strength of every brand pair → brands to offer.

    Writes ``holdings``, ``brand_pairs`` and ``recommendations``; returns the last.
    """
    holdings = _stage(cross_selling.customer_brands(sales), f"{output_dir}/holdings")
    pairs = _stage(cross_selling.brand_pairs(holdings), f"{output_dir}/brand_pairs")
    return _stage(cross_selling.recommendations(holdings, pairs), f"{output_dir}/recommendations")


def demand_backtest_job(spark: SparkSession, sales: DataFrame, output_dir: str) -> DataFrame:
    """Sales → monthly panel → trends without the last five periods → how far they miss.

    Writes ``panel`` and ``errors``; returns the latter.
    """
    indexed = _stage(demand.with_period_index(demand.monthly_resample(sales)), f"{output_dir}/panel")
    return _stage(backtests.forecast_errors(indexed), f"{output_dir}/errors")


def churn_clv_backtest_job(spark: SparkSession, purchases: DataFrame, output_dir: str,
                           horizon: int = backtests.YEAR) -> DataFrame:
    """Purchases → labels and values as of ``horizon`` weeks ago → what customers bought since.

    Writes ``panel``, ``split``, ``customers``, ``returned_by_label`` and
    ``value_by_tenth``; returns the customers. Without earlier rows there are none.
    """
    panel = _stage(churn.weekly_panel(purchase_src.dated_purchases(purchases)), f"{output_dir}/panel")
    today = churn.latest_week(panel).first().today or 0
    past = panel.where(F.col("week") <= today - horizon)
    if past.isEmpty():
        return spark.createDataFrame([], "custKey long, fixed_churned int, adaptive_churned int, clv double, "
                                         "later_weeks int, returned int, actual_value double")
    split = _stage(churn.train_test_split(churn.training_panel(churn.customer_week_features(past))), f"{output_dir}/split")
    customers = churn.customer_table(split)
    clv = churn.future_clv(churn.remaining_lifetime(customers), churn.alive_probability(split, churn.fit_churn_model(split)))
    judged = _stage(backtests.judged_then(customers, clv, backtests.since_then(panel, today, horizon)), f"{output_dir}/customers")
    backtests.returned_by_label(judged).write.parquet(f"{output_dir}/returned_by_label")
    backtests.value_by_tenth(judged).write.parquet(f"{output_dir}/value_by_tenth")
    return judged


def uplift_targeting_job(spark: SparkSession, campaign: DataFrame, output_dir: str) -> DataFrame:
    """Campaign → expected ad effect per customer → extra sales of audiences picked by effect and by cart total.

    Writes ``customers``, ``effects`` and ``gain_curves``; returns the last.
    """
    customers = _stage(campaign_src.one_row_per_customer(campaign), f"{output_dir}/customers")
    effects = _stage(targeting.expected_effects(customers), f"{output_dir}/effects")
    return _stage(targeting.gain_curves(effects), f"{output_dir}/gain_curves")


def sales_change_job(spark: SparkSession, sales: DataFrame, output_dir: str) -> DataFrame:
    """Sales → change from last year per brand and customer, by cause → the same per brand.

    Writes ``customers`` and ``brands``; returns the latter.
    """
    customers = _stage(sales_review.customer_changes(sales), f"{output_dir}/customers")
    return _stage(sales_review.brand_changes(customers), f"{output_dir}/brands")


def retention_offer_job(spark: SparkSession, purchases: DataFrame, output_dir: str) -> DataFrame:
    """Purchases → value per customer → the customers most worth keeping, in an offer and a comparison group.

    Writes ``audience`` beside the tables of the value job in ``value``; returns the audience.
    """
    customers = churn_clv_job(spark, purchases, f"{output_dir}/value")
    return _stage(retention_offer.offer_groups(customers), f"{output_dir}/audience")


def customer_segments_job(spark: SparkSession, purchases: DataFrame, output_dir: str) -> DataFrame:
    """Purchases → recency, frequency and value per customer → segments and their mean figures.

    Writes ``measures``, ``features``, ``customers`` and ``segments``; returns the customers.
    """
    panel = churn.weekly_panel(purchase_src.dated_purchases(purchases))
    profile = churn.customer_table(churn.customer_week_features(panel, purchase_src.latest_week(purchases)))
    measured = _stage(profile.select("custKey", *segments.MEASURES), f"{output_dir}/measures")
    rows = _stage(segments.with_features(measured), f"{output_dir}/features")
    customers = _stage(segments.segmented(rows).select("custKey", *segments.MEASURES, "segment"), f"{output_dir}/customers")
    segments.segment_profile(customers).write.parquet(f"{output_dir}/segments")
    return customers


def stock_plan_job(spark: SparkSession, sales: DataFrame, output_dir: str) -> DataFrame:
    """Sales → doses to hold per brand and state, beside what the same rule would have held last quarter.

    Writes ``stock_plan`` and returns it.
    """
    return _stage(stock.stock_plan(sales), f"{output_dir}/stock_plan")
