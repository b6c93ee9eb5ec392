"""Reference SQL (DuckDB dialect) for the churn and lifetime queries.

Each constant states, over the raw ``purchases`` table, what the query of
the same name returns. Tests run it with DuckDB and compare.
"""

VALID_WEEKS = r"""
WITH parsed AS (
    SELECT custKey, gross, regexp_replace(dtKey, '^\s+|\s+$', '', 'g') AS s FROM purchases
), dated AS (
    SELECT custKey, gross,
           CASE WHEN regexp_full_match(s, '\d{8}') THEN try_strptime(s, '%Y%m%d')::DATE
                WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
           END AS day
    FROM parsed
), valid AS (
    SELECT * FROM dated WHERE day IS NOT NULL
), origin AS (
    SELECT make_date(year(min(day)), 1, 1) AS d0 FROM valid
), weeks AS (
    SELECT custKey, gross, day, (floor(datediff('day', d0, day) / 7) + 1)::INTEGER AS week
    FROM valid, origin
), panel AS (
    SELECT custKey, week, sum(gross) AS gross, count(*)::BIGINT AS num_sku
    FROM weeks GROUP BY custKey, week
), gaps AS (
    SELECT *, week - lag(week) OVER (PARTITION BY custKey ORDER BY week) AS gap,
           row_number() OVER (PARTITION BY custKey ORDER BY week) AS purchase_seq,
           min(week) OVER (PARTITION BY custKey) AS entry_week
    FROM panel
), customers AS (
    SELECT custKey, min(week)::INTEGER AS first_week, max(week)::INTEGER AS last_week,
           (max(week) - min(week) + 1)::INTEGER AS lifetime,
           ((SELECT max(week) FROM panel) - max(week))::INTEGER AS currentperiod,
           count(*)::INTEGER AS npurchases,
           coalesce(trunc(avg(gap)), 0)::INTEGER AS muperiod,
           CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) ELSE 116.0 END AS sdperiod,
           avg(gross) AS mupurchase, coalesce(sum(gross), 0.0) AS histvalue
    FROM gaps GROUP BY custKey
)
"""

WEEKLY_PANEL = VALID_WEEKS + "SELECT custKey, week, gross, num_sku FROM panel"

PURCHASES_WEEK_OF_YEAR = VALID_WEEKS + """
SELECT custKey, (floor((dayofyear(day) - 1) / 7) + 1)::INTEGER AS week_of_year,
       sum(gross) AS gross, count(*)::BIGINT AS num_sku
FROM weeks GROUP BY 1, 2
"""

RFM_FEATURES = VALID_WEEKS + """
SELECT custKey, week, gross, purchase_seq::INTEGER AS purchase_seq, entry_week::INTEGER AS entry_week,
       (week - entry_week + 1)::INTEGER AS lifetime_seq, coalesce(gap, 0)::INTEGER AS timelag
FROM gaps
"""

CUSTOMER_LIFETIME = VALID_WEEKS + """
SELECT custKey, first_week, last_week, lifetime, currentperiod, npurchases FROM customers
"""

CHURN_FIXED_RULE = VALID_WEEKS + """
SELECT custKey, currentperiod, (currentperiod > 4)::INTEGER AS churned FROM customers
"""

INTERPURCHASE_PROFILE = VALID_WEEKS + """
SELECT custKey, first_week, last_week, lifetime, currentperiod, npurchases, muperiod, sdperiod,
       mupurchase, histvalue
FROM customers
"""

INTERPURCHASE_BANDS = VALID_WEEKS + """
, bands AS (
    SELECT npurchases, avg(muperiod) AS mu, stddev_samp(muperiod) AS sd
    FROM customers WHERE npurchases > 1 GROUP BY npurchases
)
SELECT npurchases, mu, sd,
       CASE WHEN mu - 1.96 * sd < 0 THEN 0.0 ELSE mu - 1.96 * sd END AS lwr,
       mu + 1.96 * sd AS upr, mu / 4 AS mu_months,
       (CASE WHEN mu - 1.96 * sd < 0 THEN 0.0 ELSE mu - 1.96 * sd END) / 4 AS lwr_months,
       (mu + 1.96 * sd) / 4 AS upr_months
FROM bands
"""

CHURN_ADAPTIVE = VALID_WEEKS + """
SELECT custKey, currentperiod, muperiod, sdperiod,
       (currentperiod > muperiod + 1.96 * sdperiod)::INTEGER AS churned
FROM customers
"""

CHURN_TRAINING_PANEL = VALID_WEEKS + """
SELECT g.custKey, g.week, g.gross, g.num_sku, g.purchase_seq::INTEGER AS purchase_seq,
       (g.week - g.entry_week + 1)::INTEGER AS lifetime_seq, coalesce(g.gap, 0)::INTEGER AS timelag,
       CASE WHEN g.week = c.last_week
            THEN (c.currentperiod > c.muperiod + 1.96 * c.sdperiod)::INTEGER ELSE 0 END AS churned
FROM gaps g JOIN customers c USING (custKey)
"""

REMAINING_LIFETIME = VALID_WEEKS + """
, mean_life AS (SELECT ceil(avg(lifetime))::INTEGER AS L FROM customers)
SELECT custKey, lifetime,
       (CASE WHEN lifetime <= L THEN L - lifetime ELSE lifetime + 12 END)::INTEGER AS remaining
FROM customers, mean_life
"""

CHURN_FREQUENCY_TABLE = VALID_WEEKS + """
, labels AS (
    SELECT 'fixed' AS rule, (currentperiod > 4)::INTEGER AS churned FROM customers
    UNION ALL
    SELECT 'adaptive', (currentperiod > muperiod + 1.96 * sdperiod)::INTEGER FROM customers
), grid AS (
    SELECT * FROM (VALUES ('fixed', 0), ('fixed', 1), ('adaptive', 0), ('adaptive', 1)) t(rule, churned)
)
SELECT g.rule, g.churned, count(l.rule)::BIGINT AS n,
       count(l.rule) / (SELECT count(*) FROM labels x WHERE x.rule = g.rule)::DOUBLE AS share
FROM grid g LEFT JOIN labels l ON l.rule = g.rule AND l.churned = g.churned
GROUP BY g.rule, g.churned
"""

PURCHASES_PROFILE = r"""
WITH parsed AS (
    SELECT *, regexp_replace(dtKey, '^\s+|\s+$', '', 'g') AS s FROM purchases
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(s, '\d{8}') THEN try_strptime(s, '%Y%m%d')::DATE
                   WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
              END AS day
    FROM parsed
)
SELECT count(*)::BIGINT AS n_rows, 3 AS n_columns, count(DISTINCT custKey)::BIGINT AS n_customers,
       count(*) FILTER (WHERE day IS NULL)::BIGINT AS n_invalid_day,
       count(*) FILTER (WHERE gross IS NULL)::BIGINT AS n_null_gross,
       min(day) AS first_day, max(day) AS last_day
FROM dated
"""

GAP_HISTOGRAM = VALID_WEEKS + """
, x AS (SELECT muperiod / 4.0 AS x FROM customers WHERE npurchases > 1)
, p AS (SELECT min(x) AS a, max(x) AS b, (max(x) - min(x)) / 29 AS w FROM x)
, bins AS (
    SELECT k::INTEGER AS bin, a - w / 2 + (k - 1) * w AS lower, a - w / 2 + k * w AS upper
    FROM p, range(1, 31) r(k) WHERE w > 0
    UNION ALL SELECT 1, a, a FROM p WHERE w = 0
)
SELECT bin, lower, upper,
       (SELECT count(*) FROM x WHERE (x.x > bins.lower AND x.x <= bins.upper)
                                  OR (bins.lower = bins.upper))::BIGINT AS n
FROM bins
"""

CLV_SUMMARY_OF_HISTVALUE = VALID_WEEKS + """
SELECT count(*)::BIGINT AS n, min(histvalue) AS min_value, quantile_cont(histvalue, 0.25) AS q1,
       quantile_cont(histvalue, 0.5) AS median, avg(histvalue) AS mean_value,
       quantile_cont(histvalue, 0.75) AS q3, max(histvalue) AS max_value
FROM customers
"""

CHURN_COHORT_RETENTION = VALID_WEEKS + """
, cohort_rows AS (
    SELECT (floor((entry_week - 1) / 13) + 1)::INTEGER AS cohort, (week - entry_week)::INTEGER AS offset_weeks,
           entry_week, week
    FROM gaps
), entries AS (
    SELECT cohort, entry_week, count(*) AS entered FROM cohort_rows WHERE offset_weeks = 0 GROUP BY cohort, entry_week
), counts AS (
    SELECT cohort, offset_weeks, count(*)::BIGINT AS active FROM cohort_rows GROUP BY cohort, offset_weeks
), sized AS (
    SELECT c.cohort, c.offset_weeks, c.active, sum(e.entered)::BIGINT AS cohort_size
    FROM counts c JOIN entries e
      ON e.cohort = c.cohort AND e.entry_week + c.offset_weeks <= (SELECT max(week) FROM cohort_rows)
    GROUP BY c.cohort, c.offset_weeks, c.active
)
SELECT cohort, offset_weeks, active, cohort_size, active / cohort_size::DOUBLE AS retention FROM sized
"""

LIFETIME_DENSITY = VALID_WEEKS + """
, xs AS (SELECT lifetime / 4.0 AS x FROM customers WHERE npurchases > 1)
, stats AS (
    SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo_x, max(x) AS hi_x,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM xs
), bw AS (
    SELECT *, 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                         WHEN sd > 0 THEN sd WHEN abs(lo_x) > 0 THEN abs(lo_x) ELSE 1.0 END
              * pow(n, -0.2) AS h
    FROM stats
), grid AS (
    SELECT k::INTEGER AS point, (lo_x - 3 * h) + (k - 1) * ((hi_x + 3 * h) - (lo_x - 3 * h)) / 511.0 AS gx
    FROM bw, range(1, 513) g(k)
)
SELECT point, gx AS x,
       sum(exp(-0.5 * pow((gx - xs.x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM grid, bw, xs
GROUP BY point, gx, n, h
"""

CUSTOMER_SURVIVAL_CURVE = VALID_WEEKS + """
, labels AS (
    SELECT 'fixed' AS rule, lifetime, currentperiod, currentperiod > 4 AS churned FROM customers
    UNION ALL
    SELECT 'adaptive', lifetime, currentperiod, currentperiod > muperiod + 1.96 * sdperiod FROM customers
), times AS (
    SELECT rule, churned, CASE WHEN churned THEN lifetime ELSE lifetime + currentperiod END AS weeks FROM labels
), steps AS (
    SELECT rule, weeks, count(*) FILTER (WHERE churned) AS churned,
           sum(count(*)) OVER (PARTITION BY rule ORDER BY weeks DESC) AS at_risk
    FROM times GROUP BY rule, weeks
), curve AS (
    SELECT rule, weeks, at_risk, churned,
           product(1 - churned / at_risk) OVER (PARTITION BY rule ORDER BY weeks) AS survival,
           sum(CASE WHEN at_risk > churned THEN churned / (at_risk * (at_risk - churned)) END)
               OVER (PARTITION BY rule ORDER BY weeks) AS spread
    FROM steps WHERE churned > 0
)
SELECT rule, weeks::INTEGER AS weeks, at_risk::BIGINT AS at_risk, churned::BIGINT AS churned, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error
FROM curve
"""
