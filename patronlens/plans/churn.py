"""Churn labelling and customer lifetime value from item-level purchases.

The pipeline resamples purchases to a customer-week panel, derives recency,
frequency, money and tenure features, labels churn by a fixed rule and by
each customer's own buying rhythm, fits a logistic churn model, and projects
discounted future value per customer.

Partitioning: the panel is aggregated on (custKey, week), which spreads even
a customer holding a tenth of all rows over many tasks after a map-side
partial aggregation. Every per-customer figure after that is a window over
``custKey`` on the (much smaller) panel, so all customer features share one
shuffle and one sort; customer-level tables are the panel's last row per
customer, not a second aggregation.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.aggregates import null_aware_sum
from patronlens.functions.dates import week_of_year
from patronlens.operators.ranking import global_row_number
from patronlens.operators.regression import LogisticFit, fit_logistic
from patronlens.session import ensure_checkpoint_dir, shuffle_partitions
from patronlens.sources.purchases import unit_hash



def _customer() -> Window:
    return Window.partitionBy("custKey")


def _customer_by_week() -> Window:
    return Window.partitionBy("custKey").orderBy("week")


# Churn rule constants: the fixed rule's horizon in weeks, the band width of
# the adaptive rule, and the deviation assumed when a customer has fewer than
# two gaps between active weeks.
FIXED_HORIZON_WEEKS = 4
BAND_Z = 1.96
DEFAULT_GAP_SD = 116.0
LOGIT_FEATURES = ("timelag", "lifetime_seq", "gross")
PROBABILITY_CUT = 0.023
EXTRA_LIFE_WEEKS = 12
WEEKLY_DISCOUNT = 0.05
# Width of an entry cohort in weeks: a quarter of a year.
COHORT_WEEKS = 13


def weekly_panel(dated: DataFrame, period: str = "week", skip_nulls: bool = True) -> DataFrame:
    """One row per customer and active period: spend and item count.

    ``gross`` sums the non-null amounts (NULL when all are NULL); with
    ``skip_nulls=False`` one missing amount makes the week's spend NULL, as a
    sum without NULL removal does. ``num_sku`` counts rows, i.e. items, not
    distinct products. Rows without a valid ``purchase_day`` (NULL period)
    are dropped after the aggregation, by a count of valid days that the
    optimizer cannot push below the parse.
    """
    return (dated.groupBy("custKey", period)
            .agg(null_aware_sum("gross", skip_nulls).alias("gross"),
                 F.count(F.lit(1)).alias("num_sku"),
                 F.count("purchase_day").alias("_valid_days"))
            .where(F.col("_valid_days") > 0).drop("_valid_days"))


def week_of_year_panel(valid: DataFrame) -> DataFrame:
    """Customer-week panel keyed by week within the calendar year (years merge)."""
    return weekly_panel(valid.withColumn("week_of_year", week_of_year(F.col("purchase_day"))),
                        "week_of_year")


def latest_week(panel: DataFrame) -> DataFrame:
    """One-row table holding ``today``: the largest week in the panel."""
    return panel.agg(F.max("week").cast("int").alias("today"))


def customer_week_features(panel: DataFrame, today: DataFrame | int | None = None,
                           default_sd: float = DEFAULT_GAP_SD) -> DataFrame:
    """Panel rows with every per-customer feature, on one partitioning.

    Adds purchase_seq, entry_week, lifetime_seq and timelag (row features),
    and first_week, last_week, lifetime, npurchases, currentperiod,
    muperiod, sdperiod, mupurchase and histvalue (customer features).
    ``today`` is the week churn is judged at: a one-row table with column
    ``today``, a week number (to judge as of a chosen week), or by default
    the latest week of the panel. ``default_sd`` is the gap deviation taken
    for a customer with fewer than two gaps.
    """
    if today is None:
        today = latest_week(panel)
    elif isinstance(today, int):
        today = panel.sparkSession.range(1).select(F.lit(today).cast("int").alias("today"))
    gap = F.col("week") - F.lag("week").over(_customer_by_week())
    stage = (panel
             .withColumn("purchase_seq", F.row_number().over(_customer_by_week()).cast("int"))
             .withColumn("_gap", gap.cast("int")))
    gap_sd = F.stddev_samp("_gap").over(_customer())
    return (stage
            .withColumn("first_week", F.min("week").over(_customer()).cast("int"))
            .withColumn("last_week", F.max("week").over(_customer()).cast("int"))
            .withColumn("npurchases", F.count(F.lit(1)).over(_customer()).cast("int"))
            .withColumn("_ngaps", F.count("_gap").over(_customer()))
            .withColumn("muperiod", F.coalesce(F.avg("_gap").over(_customer()).cast("int"), F.lit(0)))
            .withColumn("sdperiod", F.when(F.col("_ngaps") >= 2, gap_sd).otherwise(F.lit(float(default_sd))))
            .withColumn("mupurchase", F.avg("gross").over(_customer()))
            .withColumn("histvalue", F.coalesce(F.sum("gross").over(_customer()), F.lit(0.0)))
            .withColumn("entry_week", F.col("first_week"))
            .withColumn("lifetime_seq", (F.col("week") - F.col("entry_week") + 1).cast("int"))
            .withColumn("timelag", F.coalesce(F.col("_gap"), F.lit(0)))
            .withColumn("lifetime", (F.col("last_week") - F.col("first_week") + 1).cast("int"))
            .crossJoin(F.broadcast(today))
            .withColumn("currentperiod", (F.col("today") - F.col("last_week")).cast("int"))
            .drop("_gap", "_ngaps", "today"))


def customer_table(features: DataFrame) -> DataFrame:
    """One row per customer: the panel's last active week carries every figure."""
    return features.where(F.col("purchase_seq") == F.col("npurchases"))


def adaptive_label(z: float = BAND_Z) -> Column:
    """Churned when the weeks since the last purchase exceed mean gap + z sd."""
    return (F.col("currentperiod") > F.col("muperiod") + F.lit(z) * F.col("sdperiod")).cast("int")


def fixed_label(horizon: int = FIXED_HORIZON_WEEKS) -> Column:
    return (F.col("currentperiod") > F.lit(horizon)).cast("int")


def interpurchase_bands(customers: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Mean typical gap of repeat buyers per number of active weeks, with a band.

    The lower end is clamped at 0 but stays NULL when the deviation is
    undefined (a single customer in the group).
    """
    grouped = (customers.where(F.col("npurchases") > 1).groupBy("npurchases")
               .agg(F.avg("muperiod").alias("mu"), F.stddev_samp("muperiod").alias("sd")))
    low = F.col("mu") - F.lit(z) * F.col("sd")
    return (grouped
            .withColumn("lwr", F.when(low < 0, F.lit(0.0)).otherwise(low))
            .withColumn("upr", F.col("mu") + F.lit(z) * F.col("sd"))
            .withColumn("mu_months", F.col("mu") / 4)
            .withColumn("lwr_months", F.col("lwr") / 4)
            .withColumn("upr_months", F.col("upr") / 4))


def training_panel(features: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Customer-week rows with the adaptive label on each customer's last week."""
    return features.withColumn(
        "churned", F.when(F.col("week") == F.col("last_week"), adaptive_label(z)).otherwise(F.lit(0)))


def remaining_lifetime(customers: DataFrame, extra_weeks: int = EXTRA_LIFE_WEEKS) -> DataFrame:
    """Expected remaining weeks: up to the mean lifetime, else ``extra_weeks`` more.

    ``L = ceil(mean lifetime)``; a customer at or below L has ``L - lifetime``
    weeks left, one above it ``lifetime + extra_weeks``.
    """
    mean_life = customers.agg(F.ceil(F.avg("lifetime")).cast("int").alias("_L"))
    return (customers.crossJoin(F.broadcast(mean_life))
            .withColumn("remaining", F.when(F.col("lifetime") <= F.col("_L"),
                                            F.col("_L") - F.col("lifetime"))
                        .otherwise(F.col("lifetime") + extra_weeks).cast("int"))
            .drop("_L"))


def train_test_split(panel: DataFrame, share: float = 0.7, seed: int = 42,
                     keys: tuple[str, ...] = ("custKey", "week")) -> DataFrame:
    """Mark exactly ceil(share * N) rows 'train' and the rest 'test'.

    Rows are ordered by a seeded hash of the key columns (the keys break
    ties) and cut. The hash is uniform on [0, 1), so equal-width slices of it
    are ranges of the order: their row counts tell which slice holds the cut,
    and only that one has to be sorted and numbered. The panel itself is not
    exchanged. The split depends only on the seed and the key values.
    """
    spark = panel.sparkSession
    ensure_checkpoint_dir(spark)
    parts = shuffle_partitions(spark)
    place = F.col("_u") * parts
    sliced = (panel.withColumn("_u", unit_hash(seed, *[F.col(k) for k in keys]))
              .withColumn("_slice", F.floor(place)).checkpoint())
    sizes = sorted(sliced.groupBy("_slice").count().collect())
    # Decimal arithmetic, so ceil(0.7 * 10) is 7 and not 8.
    cut = math.ceil(Decimal(str(share)) * sum(n for _, n in sizes))
    cut_slice, before, seen = 0, 0, 0
    for k, n in sizes:
        if seen < cut:
            cut_slice, before = k, seen
        seen += n

    whole = sliced.where(F.col("_slice") != cut_slice).withColumn(
        "split", F.when(F.col("_slice") < cut_slice, "train").otherwise("test"))
    numbered = global_row_number(sliced.where(F.col("_slice") == cut_slice), ["_u", *keys], "_rn",
                                 bucket=F.floor((place - cut_slice) * parts))
    divided = numbered.withColumn("split", F.when(F.col("_rn") <= cut - before, "train").otherwise("test"))
    return whole.unionByName(divided.drop("_rn")).drop("_u", "_slice")


def fit_churn_model(split_panel: DataFrame, features=LOGIT_FEATURES) -> LogisticFit:
    """Logistic churn model on the training rows (rows with NULL gross left out)."""
    return fit_logistic(split_panel.where(F.col("split") == "train"), "churned", list(features))


def score_rows(rows: DataFrame, fit: LogisticFit, cut: float = PROBABILITY_CUT) -> DataFrame:
    """Add ``yhat`` (NULL when a feature is NULL) and the 0/1 ``predicted`` flag."""
    return (rows.withColumn("yhat", fit.probability())
            .withColumn("predicted", F.when(F.col("yhat") > cut, 1).when(F.col("yhat") <= cut, 0)))


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Confusion counts and correctly named ratios; NULL for a zero denominator."""
    s = scores.where(F.col("predicted").isNotNull())
    a, p = F.col("churned"), F.col("predicted")
    counts = s.agg(F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                   F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (counts
            .withColumn("accuracy", ratio(tp + tn, tp + fp + fn + tn))
            .withColumn("precision", ratio(tp, tp + fp))
            .withColumn("recall", ratio(tp, tp + fn))
            .withColumn("specificity", ratio(tn, tn + fp))
            .withColumn("f1", hmean(F.col("precision"), F.col("recall")))
            .withColumn("recall_specificity_hmean", hmean(F.col("recall"), F.col("specificity"))))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def hmean(x: Column, y: Column) -> Column:
    """Harmonic mean; NULL when an input is NULL or both are 0."""
    return F.try_divide(2 * x * y, x + y)


def cross_table(scores: DataFrame) -> DataFrame:
    """Actual against predicted churn: counts, shares and chi-square cells.

    All four cells of the 2 x 2 grid are present (count 0 allowed). One pass
    counts them, and all margins are sums of these four numbers.
    """
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = scores.where(F.col("predicted").isNotNull()).agg(*[
        F.count_if((F.col("churned") == a) & (F.col("predicted") == p)).alias(f"_{a}{p}") for a, p in cells])
    total = F.expr("_00 + _01 + _10 + _11")
    rows = []
    for a, p in cells:
        n, row, column = F.col(f"_{a}{p}"), F.col(f"_{a}0") + F.col(f"_{a}1"), F.col(f"_0{p}") + F.col(f"_1{p}")
        expected = ratio(row * column, total)
        rows.append(F.struct(
            F.lit(a).alias("churned"), F.lit(p).alias("predicted"), n.alias("n"), ratio(n, row).alias("row_share"),
            ratio(n, column).alias("col_share"), ratio(n, total).alias("table_share"),
            F.try_divide((n - expected) ** 2, F.when(expected != 0, expected)).alias("chi2_contribution")))
    return counts.select(F.inline(F.array(*rows)))


def frequency_table(customers: DataFrame, horizon: int = FIXED_HORIZON_WEEKS,
                    z: float = BAND_Z) -> DataFrame:
    """Counts and shares of churned (1) and active (0) customers per rule."""
    labels = customers.select(
        F.explode(F.array(
            F.struct(F.lit("fixed").alias("rule"), fixed_label(horizon).alias("churned")),
            F.struct(F.lit("adaptive").alias("rule"), adaptive_label(z).alias("churned")))).alias("l")
    ).select("l.*")
    spark = customers.sparkSession
    grid = spark.createDataFrame([(r, c) for r in ("fixed", "adaptive") for c in (0, 1)],
                                 "rule string, churned int")
    counts = labels.groupBy("rule", "churned").agg(F.count(F.lit(1)).alias("n"))
    per_rule = labels.groupBy("rule").agg(F.count(F.lit(1)).alias("_total"))
    return (grid.join(counts, ["rule", "churned"], "left").join(per_rule, "rule", "left")
            .fillna(0, ["n", "_total"])
            .select("rule", "churned", F.col("n").cast("long").alias("n"),
                    ratio(F.col("n"), F.col("_total")).alias("share")))


def alive_probability(panel: DataFrame, fit: LogisticFit) -> DataFrame:
    """Rescaled probability of being alive, from each customer's last week.

    s = 1 - yhat on every panel row (training and test alike) is min-max
    rescaled over all rows with a score (0.5 when all scores are equal); the
    customer's value is the one on its last active week.
    """
    scored = panel.withColumn("_s", F.lit(1.0) - fit.probability())
    bounds = scored.agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    rescaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise(
        (F.col("_s") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return (scored.where(F.col("week") == F.col("last_week"))
            .crossJoin(F.broadcast(bounds))
            .select("custKey", "last_week", F.when(F.col("_s").isNotNull(), rescaled).alias("alive")))


def cohort_retention(features: DataFrame, block: int = COHORT_WEEKS) -> DataFrame:
    """Share of each entry cohort active a given number of weeks after entry.

    A customer's cohort is the ``block``-week slice of the week scale that
    holds its first active week (cohort 1 starts at week 1). At an offset only
    customers count whose first week plus the offset lies within the data;
    later entrants could not have been seen yet. Offsets where no one of the
    cohort bought have no row. Entry weeks are counted once, a small table.
    """
    rows = features.select(
        (F.floor((F.col("first_week") - 1) / block) + 1).cast("int").alias("cohort"),
        (F.col("week") - F.col("first_week")).cast("int").alias("offset_weeks"), "first_week", "week")
    counts = (rows.groupBy("cohort", "offset_weeks", "first_week")
              .agg(F.count(F.lit(1)).alias("active"), F.max("week").alias("last")))
    entries = counts.where("offset_weeks = 0").groupBy("cohort").agg(
        F.collect_list(F.struct("first_week", "active")).alias("_entries"))  # one entry a week of the block
    last = F.broadcast(counts.agg(F.max("last").alias("_last")))
    seen = F.aggregate(F.filter("_entries", lambda e: e["first_week"] + F.col("offset_weeks") <= F.col("_last")),
                       F.lit(0).cast("long"), lambda total, e: total + e["active"])
    return (counts.groupBy("cohort", "offset_weeks").agg(F.sum("active").alias("active"))
            .join(F.broadcast(entries), "cohort").crossJoin(last).withColumn("cohort_size", seen)
            .withColumn("retention", F.col("active") / F.col("cohort_size").cast("double")))


def tenure_band(lifetime: Column) -> Column:
    """Customer lifetime in weeks as a band: one week, a quarter, a year, two years, longer."""
    return (F.when(lifetime <= 1, "1 week").when(lifetime <= 13, "2-13 weeks")
            .when(lifetime <= 52, "14-52 weeks").when(lifetime <= 104, "53-104 weeks")
            .otherwise("105+ weeks"))


def clv_by_segment(customers: DataFrame, clv: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Future value summed and averaged per adaptive churn label and tenure band.

    ``customers`` is the customer table, ``clv`` the per-customer future
    value. ``valued`` counts customers with a value; the mean is over them.
    Historical value is summed beside it, so a retention team sees what each
    segment has spent and what it is still expected to spend.
    """
    joined = customers.select("custKey", "lifetime", "histvalue", adaptive_label(z).alias("churned")).join(
        clv.select("custKey", "clv"), "custKey", "left")
    return (joined.groupBy("churned", tenure_band(F.col("lifetime")).alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count("clv").alias("valued"),
                 F.sum("clv").alias("total_clv"), F.avg("clv").alias("mean_clv"),
                 F.sum("histvalue").alias("total_histvalue")))


def discounted_value(m: Column, n: Column, p: Column, d: float = WEEKLY_DISCOUNT,
                     zero_life_as_loop: bool = False) -> Column:
    """Sum over t = 1..n of m / g^t with g = (1 + d)(1 + p); 0 when n = 0.

    Closed form of the geometric sum: m (1 - g^-n) / (g - 1), or m n when
    g is 1, so no per-row loop is needed. ``zero_life_as_loop`` reproduces
    a loop over ``1:n`` in a language where ``1:0`` counts down to 0: it
    visits t = 1 and t = 0, so a customer with no remaining life is worth
    m / g + m instead of 0.
    """
    g = (F.lit(1.0) + F.lit(d)) * (F.lit(1.0) + p)
    closed = m * (F.lit(1.0) - F.pow(g, -n.cast("double"))) / (g - F.lit(1.0))
    at_zero = m / g + m if zero_life_as_loop else F.lit(0.0)
    return (F.when(m.isNull() | p.isNull() | n.isNull(), F.lit(None).cast("double"))
            .when(n <= 0, at_zero)
            .when(g == 1.0, m * n)
            .otherwise(closed))


def future_clv(customers_remaining: DataFrame, alive: DataFrame,
               d: float = WEEKLY_DISCOUNT, zero_life_as_loop: bool = False) -> DataFrame:
    """Discounted future value per customer from spend, remaining life and churn.

    ``zero_life_as_loop`` values customers with no remaining life as the
    original per-row loop did (see ``discounted_value``).
    """
    joined = customers_remaining.select("custKey", "mupurchase", "remaining").join(
        alive.select("custKey", "alive"), "custKey", "left")
    return joined.withColumn(
        "clv", discounted_value(F.col("mupurchase"), F.col("remaining"), F.lit(1.0) - F.col("alive"), d,
                                zero_life_as_loop))
