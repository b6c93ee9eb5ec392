"""Reference SQL (DuckDB dialect) for the demand queries over ``dose_orders``."""

MONTHLY = r"""
WITH sales AS (
    SELECT customer_id, upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand, date,
           date_trunc('month', date)::DATE AS month, customer_type, customer_state, doses, gross
    FROM dose_orders
), monthly AS (
    SELECT customer_id, month, customer_type, customer_state, brand, count(*)::BIGINT AS num_trans,
           sum(doses) AS doses, sum(gross) AS gross
    FROM sales GROUP BY ALL
), months AS (
    SELECT month, row_number() OVER (ORDER BY month)::INTEGER AS t FROM (SELECT DISTINCT month FROM monthly)
), indexed AS (
    SELECT m.*, i.t FROM monthly m JOIN months i USING (month)
)
"""

MONTHLY_RESAMPLE = MONTHLY + """
SELECT customer_id, month, customer_type, customer_state, brand, num_trans, doses, gross FROM monthly
"""

SALES_DISTINCT_VALUES = MONTHLY + """
SELECT 'brand' AS "column", brand AS value, count(*)::BIGINT AS n FROM sales GROUP BY 2
UNION ALL SELECT 'customer_type', customer_type, count(*)::BIGINT FROM sales GROUP BY 2
UNION ALL SELECT 'customer_state', customer_state, count(*)::BIGINT FROM sales GROUP BY 2
"""

BUSIEST_SERIES = MONTHLY + """
, pairs AS (SELECT customer_id, brand, count(*)::BIGINT AS n FROM sales GROUP BY ALL)
SELECT customer_id, brand, n, (rank() OVER (ORDER BY n DESC))::INTEGER AS rank FROM pairs
"""

MONTH_PERIOD_INDEX = MONTHLY + """
SELECT customer_id, month, customer_type, customer_state, brand, t FROM indexed
"""

ROLLING_STOCK = MONTHLY + """
SELECT customer_id, brand, customer_type, customer_state, month, doses,
       CASE WHEN count(*) OVER w = 3 AND count(doses) OVER w = 3 THEN sum(doses) OVER w END AS doses3
FROM monthly
WINDOW w AS (PARTITION BY customer_id, brand, customer_type, customer_state ORDER BY month
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SERIES_FITS = MONTHLY + """
, agg AS (
    SELECT customer_id, brand, count(doses)::BIGINT AS n,
           regr_sxx(doses, t) AS sxx, regr_syy(doses, t) AS syy, regr_sxy(doses, t) AS sxy,
           regr_avgx(doses, t) AS mx, regr_avgy(doses, t) AS my
    FROM indexed GROUP BY customer_id, brand
), fits AS (
    SELECT customer_id, brand, n,
           CASE WHEN sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
           CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
           CASE WHEN sxx > 0 AND n >= 3
                THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se,
           CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
           CASE WHEN sxx > 0 AND n >= 3 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS sigma
    FROM agg
)
"""

SERIES_TREND = SERIES_FITS + """
SELECT customer_id, brand, n, intercept, slope, slope_se, r2, sigma FROM fits
"""

SERIES_FORECAST = SERIES_FITS + """
SELECT customer_id, brand, (m.T + r)::INTEGER AS t, intercept + slope * (m.T + r) AS yhat
FROM fits, (SELECT max(t) AS T FROM indexed) m, range(1, 6) h(r)
"""

DEMAND_CROSS_SECTION = MONTHLY + """
SELECT customer_id, brand, customer_type, customer_state, count(*)::BIGINT AS num_periods,
       sum(num_trans)::BIGINT AS num_trans, avg(doses) AS mu_doses, sum(doses) AS total_doses,
       min(t)::INTEGER AS first_t, max(t)::INTEGER AS last_t, arg_max_null(doses, t) AS last_doses
FROM indexed GROUP BY ALL
"""

BRAND_SHARE_TREND = MONTHLY + """
, per AS (SELECT brand, month, t, sum(doses) AS doses FROM indexed GROUP BY brand, month, t)
, market AS (SELECT month, sum(doses) AS market_doses FROM per GROUP BY month)
, shares AS (
    SELECT p.brand, p.month, p.t, p.doses, m.market_doses,
           CASE WHEN m.market_doses <> 0 THEN p.doses / m.market_doses END AS share
    FROM per p JOIN market m USING (month)
)
SELECT brand, month, t, doses, market_doses, share,
       regr_slope(share, t) OVER (PARTITION BY brand) AS share_slope,
       regr_intercept(share, t) OVER (PARTITION BY brand) AS share_intercept
FROM shares
"""

BRAND_FITS = MONTHLY + """
, brand_agg AS (
    SELECT brand, regr_sxx(doses, t) AS sxx, regr_sxy(doses, t) AS sxy,
           regr_avgx(doses, t) AS mx, regr_avgy(doses, t) AS my
    FROM indexed GROUP BY brand
), brand_fits AS (
    SELECT brand, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
           CASE WHEN sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept
    FROM brand_agg
), horizon AS (
    SELECT (m.T + r)::INTEGER AS t FROM (SELECT max(t) AS T FROM indexed) m, range(1, 6) h(r)
)
"""

BRAND_FORECAST = BRAND_FITS + """
SELECT brand, t, intercept + slope * t AS yhat FROM brand_fits, horizon
"""

ACTUAL_AND_FORECAST = BRAND_FITS + """
SELECT brand, t, 'actual' AS kind, avg(doses) AS value FROM indexed GROUP BY brand, t
UNION ALL
SELECT brand, t, 'forecast' AS kind, intercept + slope * t AS value FROM brand_fits, horizon
"""

BRAND_SWITCHING = r"""
WITH latest AS (SELECT date_trunc('month', max(date)) AS month FROM dose_orders
), changes AS (
    SELECT customer_id, upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
           sum(CASE WHEN date >= month - INTERVAL 11 MONTH THEN 1 ELSE -1 END * coalesce(doses, 0)) AS change
    FROM dose_orders, latest WHERE date >= month - INTERVAL 23 MONTH GROUP BY ALL
), sums AS (
    SELECT customer_id, -coalesce(sum(change) FILTER (change < 0), 0) AS l, coalesce(sum(change) FILTER (change > 0), 0) AS g
    FROM changes GROUP BY customer_id
), moves AS (
    SELECT a.brand AS from_brand, b.brand AS to_brand, -a.change * b.change / greatest(l, g) AS doses
    FROM changes a JOIN changes b USING (customer_id) JOIN sums USING (customer_id) WHERE a.change < 0 AND b.change > 0
    UNION ALL SELECT brand, NULL, -change * (1 - g / l) FROM changes JOIN sums USING (customer_id) WHERE change < 0 AND l > g
    UNION ALL SELECT NULL, brand, change * (1 - l / g) FROM changes JOIN sums USING (customer_id) WHERE change > 0 AND g > l
)
SELECT from_brand, to_brand, sum(doses) AS doses, count(*) AS customers FROM moves WHERE doses >= 0.000001
GROUP BY from_brand, to_brand
"""
