"""Regression-based ad targeting from a campaign with potential outcomes.

Outcome models are least-squares fits aggregated in one pass; customers are
scored with the fitted expression, cut into equal-count quintiles by a
distributed range rank, and the top quintile becomes the new audience whose
return on the ad budget is computed from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.operators.ranking import global_ntile, global_row_number
from patronlens.operators.regression import LinearFit, fit_ols
from patronlens.session import ensure_checkpoint_dir

CART_FEATURES = ["PREVIOUS_CHECKOUTS", "PAGE_VIEWS", "ESTIMATED_INCOME_DECILE", "PRODUCT_VIEWS"]
NON_FEATURES = ["CUSTID", "CART_TOTAL", "CART_TOTAL_Y0", "CART_TOTAL_Y1",
                "ASSIGNED_DISPLAY_AD", "ATTRIB_DISPLAY_AD", "CART_EFFECT"]
BUDGET = 10000.0
TILES = 5


def treatment_effect(customers: DataFrame) -> DataFrame:
    return customers.select("CUSTID", "CART_TOTAL_Y0", "CART_TOTAL_Y1",
                            (F.col("CART_TOTAL_Y1") - F.col("CART_TOTAL_Y0")).alias("cart_effect"))


def outcome_features(customers: DataFrame) -> list[str]:
    """Every column except the id, the outcomes and the ad flags."""
    return [c for c in customers.columns if c not in NON_FEATURES]


def potential_outcome_models(customers: DataFrame) -> DataFrame:
    """One least-squares fit per potential outcome on all customer features.

    Each fit passes over the customers twice, so they are stored first.
    """
    spark = customers.sparkSession
    features = outcome_features(customers)
    ensure_checkpoint_dir(spark)
    customers = customers.select("CART_TOTAL_Y0", "CART_TOTAL_Y1", *features).checkpoint()
    frames = []
    for outcome, column in (("Y1", "CART_TOTAL_Y1"), ("Y0", "CART_TOTAL_Y0")):
        fit = fit_ols(customers, column, features)
        frames.append(fit.coefficients_frame(spark)
                      .select(F.lit(outcome).alias("outcome"), "*", F.lit(fit.r2).cast("double").alias("r2")))
    return reduce(DataFrame.unionByName, frames)


def cart_total_model(customers: DataFrame) -> LinearFit:
    return fit_ols(customers, "CART_TOTAL", CART_FEATURES)


def score_quintiles(customers: DataFrame, fit: LinearFit, tiles: int = TILES) -> DataFrame:
    """Fitted cart total and its equal-count bucket (ties broken by CUSTID).

    Customers without a score keep a NULL bucket.
    """
    scored = customers.withColumn("yhat", fit.linear_predictor())
    ranked = global_ntile(scored.where(F.col("yhat").isNotNull()),
                          [F.col("yhat"), F.col("CUSTID")], tiles, "quintile")
    unscored = scored.where(F.col("yhat").isNull()).withColumn("quintile", F.lit(None).cast("int"))
    return ranked.unionByName(unscored)


def quintile_profile(quintiles: DataFrame) -> DataFrame:
    return quintiles.groupBy("quintile").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg("CART_TOTAL").alias("mean_cart_total"))


def target_top_quintile(quintiles: DataFrame, tiles: int = TILES) -> DataFrame:
    return quintiles.withColumn("new_target", (F.col("quintile") == tiles).cast("int"))


def target_group_mean(targets: DataFrame) -> LinearFit:
    """CART_TOTAL on the audience flag without intercept: the audience's mean."""
    return fit_ols(targets.where(F.col("new_target").isNotNull()), "CART_TOTAL", ["new_target"],
                   intercept=False)


def target_group_frame(spark: SparkSession, fit: LinearFit) -> DataFrame:
    return spark.createDataFrame(
        [(fit.n, fit.estimate[0], fit.std_error[0], fit.t_value[0], fit.p_value[0])],
        "n long, estimate double, std_error double, t_value double, p_value double")


def budget_allocation(quintiles: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Attributed purchases per quintile and that share of the budget."""
    per = quintiles.groupBy("quintile").agg(F.sum("ATTRIB_DISPLAY_AD").cast("long").alias("attributed"),
                                            F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("attributed").alias("_all"))
    share = F.try_divide(F.col("attributed").cast("double"), F.when(F.col("_all") > 0, F.col("_all")))
    return (per.crossJoin(F.broadcast(total)).withColumn("share", share)
            .withColumn("spend", F.col("share") * F.lit(budget)).drop("_all"))


def segment_roi(quintiles: DataFrame, budget_rows: DataFrame, audience_value: float | None,
                tiles: int = TILES) -> DataFrame:
    """Return on the audience's share of spend: (customers x value - spend) / spend."""
    customers = quintiles.agg(F.count_if(F.col("quintile") == tiles).alias("customers"))
    spend = budget_rows.where(F.col("quintile") == tiles).agg(F.max("spend").alias("spend"))
    roi = F.try_divide(F.col("customers") * F.col("value") - F.col("spend"),
                       F.when(F.col("spend") != 0, F.col("spend")))
    return (customers.crossJoin(spend)
            .withColumn("value", F.lit(audience_value).cast("double"))
            .withColumn("roi", roi).withColumn("roi_pct", F.col("roi") * 100)
            .select("customers", "value", "spend", "roi", "roi_pct"))


def uplift_by_decile(customers: DataFrame) -> DataFrame:
    """Per income decile: the ad's true mean effect beside the observed uplift.

    The campaign records both potential cart totals, so the true effect
    Y1 - Y0 is known for every customer. Next to its mean stands what a plain
    comparison of observed cart totals between assigned and unassigned
    customers reports; where the two differ, the assignment was not random
    within the decile or the outcome models would be misled. Customers with
    no decile form a group of their own.
    """
    assigned = F.col("ASSIGNED_DISPLAY_AD") == 1
    return (customers.groupBy(F.col("ESTIMATED_INCOME_DECILE").alias("decile"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("CART_TOTAL_Y1") - F.col("CART_TOTAL_Y0")).alias("mean_effect"),
                 F.count_if(assigned).alias("n_assigned"),
                 F.avg(F.when(assigned, F.col("CART_TOTAL"))).alias("mean_assigned"),
                 F.avg(F.when(~assigned, F.col("CART_TOTAL"))).alias("mean_control"))
            .withColumn("observed_uplift", F.col("mean_assigned") - F.col("mean_control")))


TEST_MEASURES = ["CART_TOTAL", "PREVIOUS_CHECKOUTS", "PAGE_VIEWS", "PRODUCT_VIEWS", "ESTIMATED_INCOME_DECILE"]


def ad_test_readout(customers: DataFrame, measures: list[str] = TEST_MEASURES, z: float = 1.96) -> DataFrame:
    """Assigned against other customers, per measure: means, their difference and its band.

    The first measure is the ad's effect; the others tell whether both groups were
    alike before. All figures come from one pass over the customers.
    """
    value = {(m, g): F.when(F.col("ASSIGNED_DISPLAY_AD") == g, F.col(m).cast("double")) for m in measures for g in (0, 1)}
    found = customers.agg(*[f(v).alias(f"{name}_{m}_{g}") for (m, g), v in value.items()
                            for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    rows = []
    for m in measures:
        n1, n0, mean1, mean0, v1, v0 = (F.col(f"{name}_{m}_{g}") for name in ("n", "mean", "var") for g in (1, 0))
        error, spread = F.sqrt(F.try_divide(v1, n1) + F.try_divide(v0, n0)), F.sqrt((v1 + v0) / 2)
        rows.append(F.struct(
            F.lit(m).alias("measure"), n1.alias("n1"), n0.alias("n0"), mean1.alias("mean1"), mean0.alias("mean0"),
            (mean1 - mean0).alias("diff"), error.alias("std_error"), (mean1 - mean0 - z * error).alias("lwr"),
            (mean1 - mean0 + z * error).alias("upr"), F.try_divide(mean1 - mean0, spread).alias("std_diff")))
    return found.select(F.inline(F.array(*rows)))


def expected_effects(customers: DataFrame) -> DataFrame:
    """``CUSTID, effect, cart, gain``: expected ad effect, expected cart total and true effect.

    The expected effect is the difference of both potential-outcome fits. Customers
    that miss a feature are left out.
    """
    features = outcome_features(customers)
    with_ad, without = (fit_ols(customers, column, features).linear_predictor() for column in ("CART_TOTAL_Y1", "CART_TOTAL_Y0"))
    return customers.dropna(subset=features).select(
        "CUSTID", (with_ad - without).alias("effect"), cart_total_model(customers).linear_predictor().alias("cart"),
        (F.col("CART_TOTAL_Y1") - F.col("CART_TOTAL_Y0")).alias("gain"))


def gain_curves(effects: DataFrame) -> DataFrame:
    """Extra sales of the best 1 to 10 tenths of customers, picked by effect and by cart total.

    A customer enters at the first tenth whose audience reaches its rank, so each
    policy needs one ranking, and sums over ten rows give the curve.
    """
    spark = effects.sparkSession
    entered = reduce(DataFrame.unionByName, [
        global_row_number(effects, [-F.col(score), F.col("CUSTID")], "rank", total_out="n")
        .groupBy(F.lit(policy).alias("policy"), (F.floor(10 * (F.col("rank") - 1) / F.col("n")) + 1).cast("int").alias("tenth"))
        .agg(F.sum("gain").alias("own"), F.count(F.lit(1)).alias("new")) for policy, score in (("effect", "effect"), ("cart", "cart"))])
    steps = spark.createDataFrame([(p, t) for p in ("effect", "cart") for t in range(1, 11)], "policy string, tenth int")
    so_far, whole = Window.partitionBy("policy").orderBy("tenth"), Window.partitionBy("policy")
    curve = steps.join(entered, ["policy", "tenth"], "left").select(
        "policy", "tenth", F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("customers"),
        F.sum(F.coalesce("own", F.lit(0.0))).over(so_far).alias("gain"), (F.sum("own").over(whole) / F.sum("new").over(whole)).alias("mean"))
    return curve.where("customers > 0").select("policy", "tenth", "customers", "gain", (F.col("customers") * F.col("mean")).alias("random_gain"))
