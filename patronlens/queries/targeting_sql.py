"""Reference SQL (DuckDB dialect) for the ad-targeting queries."""

TREATMENT_EFFECT = """
SELECT DISTINCT CUSTID, CART_TOTAL_Y0, CART_TOTAL_Y1, CART_TOTAL_Y1 - CART_TOTAL_Y0 AS cart_effect
FROM ad_campaign
"""

UPLIFT_BY_DECILE = """
WITH customers AS (SELECT DISTINCT * FROM ad_campaign)
SELECT ESTIMATED_INCOME_DECILE AS decile, count(*)::BIGINT AS n,
       avg(CART_TOTAL_Y1 - CART_TOTAL_Y0) AS mean_effect,
       count(*) FILTER (WHERE ASSIGNED_DISPLAY_AD = 1)::BIGINT AS n_assigned,
       avg(CART_TOTAL) FILTER (WHERE ASSIGNED_DISPLAY_AD = 1) AS mean_assigned,
       avg(CART_TOTAL) FILTER (WHERE ASSIGNED_DISPLAY_AD <> 1) AS mean_control,
       avg(CART_TOTAL) FILTER (WHERE ASSIGNED_DISPLAY_AD = 1)
         - avg(CART_TOTAL) FILTER (WHERE ASSIGNED_DISPLAY_AD <> 1) AS observed_uplift
FROM customers GROUP BY ESTIMATED_INCOME_DECILE
"""

AD_TEST_READOUT = """
WITH customers AS (SELECT DISTINCT * FROM ad_campaign), measures AS (
    SELECT 'CART_TOTAL' AS measure, ASSIGNED_DISPLAY_AD AS g, CART_TOTAL::DOUBLE AS x FROM customers
    UNION ALL SELECT 'PREVIOUS_CHECKOUTS', ASSIGNED_DISPLAY_AD, PREVIOUS_CHECKOUTS FROM customers
    UNION ALL SELECT 'PAGE_VIEWS', ASSIGNED_DISPLAY_AD, PAGE_VIEWS FROM customers
    UNION ALL SELECT 'PRODUCT_VIEWS', ASSIGNED_DISPLAY_AD, PRODUCT_VIEWS FROM customers
    UNION ALL SELECT 'ESTIMATED_INCOME_DECILE', ASSIGNED_DISPLAY_AD, ESTIMATED_INCOME_DECILE FROM customers
), found AS (
    SELECT measure, count(x) FILTER (WHERE g = 1) AS n1, count(x) FILTER (WHERE g = 0) AS n0,
           avg(x) FILTER (WHERE g = 1) AS mean1, avg(x) FILTER (WHERE g = 0) AS mean0,
           var_samp(x) FILTER (WHERE g = 1) AS v1, var_samp(x) FILTER (WHERE g = 0) AS v0
    FROM measures GROUP BY measure
)
SELECT measure, n1, n0, mean1, mean0, mean1 - mean0 AS diff, sqrt(v1 / n1 + v0 / n0) AS std_error,
       mean1 - mean0 - 1.96 * sqrt(v1 / n1 + v0 / n0) AS lwr, mean1 - mean0 + 1.96 * sqrt(v1 / n1 + v0 / n0) AS upr,
       (mean1 - mean0) / nullif(sqrt((v1 + v0) / 2), 0) AS std_diff
FROM found
"""
