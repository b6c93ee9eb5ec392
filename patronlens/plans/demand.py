"""Demand resampling, trends and forecasts from sales transactions.

Transactions become a monthly panel per customer, month, type, state and
brand. Every customer-brand series is fitted in the same job with grouped
regression aggregates; brands are fitted jointly through per-brand
aggregates (the interaction model's slopes equal per-brand fits, and its
pooled error is the sum of the per-brand residual sums of squares).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.functions.aggregates import null_aware_sum
from patronlens.functions.distributions import t_two_sided_p
from patronlens.operators.ranking import competition_rank
from patronlens.operators.regression import LinearFit, finish_simple_trend, fit_ols, simple_trend_aggregates
from patronlens.session import ship_package
from patronlens.sources.sales import normalise

PANEL_KEYS = ["customer_id", "month", "customer_type", "customer_state", "brand"]
SERIES_KEYS = ["customer_id", "brand", "customer_type", "customer_state"]
HORIZON = 5


def monthly_resample(sales: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """One row per customer, month, type, state and brand present.

    NULL type or state forms a group of its own; sums skip NULLs and are
    NULL when every value is NULL. With ``skip_nulls=False`` one missing
    value makes the month's sum NULL, as a sum without NULL removal does.
    """
    return (normalise(sales).groupBy(*PANEL_KEYS)
            .agg(F.count(F.lit(1)).alias("num_trans"), null_aware_sum("doses", skip_nulls).alias("doses"),
                 null_aware_sum("gross", skip_nulls).alias("gross")))


def busiest_series(sales: DataFrame) -> DataFrame:
    """Transactions per customer-brand pair and their rank, busiest first (ties share)."""
    counts = normalise(sales).groupBy("customer_id", "brand").agg(F.count(F.lit(1)).alias("n"))
    return competition_rank(counts, "n", descending=True, out="rank")


def month_index(monthly: DataFrame) -> DataFrame:
    """``month`` → ``t``: rank among the months with any sales, 1 for the earliest.

    The distinct months are bounded by the calendar (twelve per year of
    history), not by the data volume, so one ordered window over them is
    cheap; the months come from the monthly panel's own aggregation, whose
    shuffle the plan shares with the panel itself.
    """
    months = monthly.select("month").distinct()
    return months.select("month", F.row_number().over(Window.orderBy("month")).cast("int").alias("t"))


def with_period_index(monthly: DataFrame) -> DataFrame:
    return monthly.join(month_index(monthly), "month")


def rolling_stock(monthly: DataFrame, width: int = 3) -> DataFrame:
    """Doses of a series' row plus the ``width - 1`` rows before it.

    Counts rows, not calendar months; NULL on the first rows and whenever a
    value in the frame is NULL.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month").rowsBetween(-(width - 1), 0)
    complete = (F.count(F.lit(1)).over(w) == width) & (F.count("doses").over(w) == width)
    return monthly.withColumn("doses3", F.when(complete, F.sum("doses").over(w)))


def series_trend(indexed: DataFrame) -> DataFrame:
    """Linear trend of doses on t for every customer-brand pair."""
    return finish_simple_trend(
        indexed.groupBy("customer_id", "brand").agg(*simple_trend_aggregates("t", "doses")))


def last_period(indexed: DataFrame) -> DataFrame:
    """One-row table with ``T``, the largest period index."""
    return indexed.agg(F.max("t").cast("int").alias("T"))


def horizon_rows(fits: DataFrame, last: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each fitted row repeated for t = T+1 .. T+horizon, with the forecast."""
    return (fits.crossJoin(F.broadcast(last))
            .withColumn("t", F.explode(F.sequence(F.col("T") + 1, F.col("T") + horizon)))
            .withColumn("yhat", F.col("intercept") + F.col("slope") * F.col("t")))


def brand_forecast_single_series(indexed: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every brand's forecast from the busiest customer-brand series' trend.

    This is how the original analysis scored its brand grid: with the model
    of one series (the pair with the most transactions, ties broken by
    customer and brand), so every brand gets the same forecast. Kept to
    reproduce that result; ``brand_trend`` gives each brand its own line.
    """
    busiest = (indexed.groupBy("customer_id", "brand").agg(F.sum("num_trans").alias("_n"))
               .orderBy(F.desc("_n"), "customer_id", "brand").limit(1).drop("_n"))
    # One fitted row: broadcasting it to the brands is bounded.
    fit = series_trend(indexed).join(busiest, ["customer_id", "brand"]).select("intercept", "slope")
    brands = indexed.select("brand").distinct().crossJoin(F.broadcast(fit))
    return horizon_rows(brands, last_period(indexed), horizon).select("brand", "t", "yhat")


@F.pandas_udf(T.DoubleType())
def _t_p_value(t, df):
    return t.combine(df, lambda a, b: t_two_sided_p(a, b) if a == a and b == b else None)


def brand_trend(indexed: DataFrame) -> DataFrame:
    """Intercept and slope per brand with errors pooled over all brands.

    One regression with an intercept for every brand and a slope for those seen in
    two or more periods; the pooled variance and the p-value have as many degrees
    of freedom as there are rows beyond these coefficients. A brand seen in one
    period has its mean as intercept and no slope. Rows without doses, and brands
    that have no others, are left out.
    """
    ship_package(indexed.sparkSession)
    per_brand = finish_simple_trend(indexed.groupBy("brand").agg(*simple_trend_aggregates("t", "doses"))).where("n > 0")
    per_brand = per_brand.withColumn("intercept", F.coalesce("intercept", "_my"))
    freedom = F.sum("n") - F.count(F.lit(1)) - F.count("slope")
    pooled = per_brand.agg(F.try_divide(F.sum(F.coalesce("_rss", "_syy")), freedom.cast("double")).alias("_s2"), freedom.alias("_df"))
    out = (per_brand.crossJoin(F.broadcast(pooled))
           .withColumn("slope_se", F.when(F.col("_df") > 0, F.sqrt(F.col("_s2") / F.when(F.col("slope").isNotNull(), F.col("_sxx")))))
           .withColumn("t_value", F.try_divide(F.col("slope"), F.col("slope_se"))))
    return out.withColumn("p_value", _t_p_value(F.col("t_value"), F.col("_df").cast("double")))


def actual_and_forecast(indexed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per brand: mean monthly doses at each observed t, then the forecasts."""
    actual = (indexed.groupBy("brand", "t").agg(F.avg("doses").alias("value"))
              .withColumn("kind", F.lit("actual")))
    future = forecast.select("brand", "t", F.lit("forecast").alias("kind"), F.col("yhat").alias("value"))
    return actual.select("brand", "t", "kind", "value").unionByName(future)


def cross_section(indexed: DataFrame) -> DataFrame:
    """Per series: periods, transactions, mean, total and last doses, first and last t."""
    return (indexed.groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("num_periods"), F.sum("num_trans").alias("num_trans"),
                 F.avg("doses").alias("mu_doses"), F.sum("doses").alias("total_doses"),
                 F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                 F.max_by("doses", "t").alias("last_doses")))


def last_quantity_model(section: DataFrame) -> LinearFit:
    """log(1 + last doses) on series history, brand and customer type."""
    rows = section.where(F.col("last_doses") > -1).withColumn("_y", F.log1p("last_doses"))
    return fit_ols(rows, "_y", ["num_periods", "num_trans", "mu_doses", "last_t", "first_t"],
                   ["brand", "customer_type"])


def brand_share_trend(indexed: DataFrame) -> DataFrame:
    """Each brand's share of all doses per month with sales, and its linear trend.

    share = brand doses / all doses of the month (NULL when the month's total
    is 0 or unknown). The trend regresses share on the period index over the
    brand's own months, so a brand that gains share grows faster than the
    market. Brand-month rows are few (brands x months); the trend is a
    window over the brand, so no second aggregation is joined back.
    """
    per = indexed.groupBy("brand", "month", "t").agg(F.sum("doses").alias("doses"))
    market = per.groupBy("month").agg(F.sum("doses").alias("market_doses"))
    brand = Window.partitionBy("brand")
    shares = per.join(market, "month").withColumn(
        "share", F.try_divide(F.col("doses"), F.when(F.col("market_doses") != 0, F.col("market_doses"))))
    return (shares
            .withColumn("share_slope", F.regr_slope("share", "t").over(brand))
            .withColumn("share_intercept", F.regr_intercept("share", "t").over(brand))
            .select("brand", "month", "t", "doses", "market_doses", "share", "share_slope", "share_intercept"))
