"""Reference SQL (DuckDB dialect) for the results of whole jobs."""

from patronlens.queries.demand_sql import MONTHLY

CROSS_SELL_JOB = r"""
WITH holdings AS (
    SELECT DISTINCT customer_id, upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand FROM dose_orders
), pairs AS (
    SELECT a.brand AS held, b.brand AS other,
           count(*) / (SELECT count(*) FROM holdings h WHERE h.brand = a.brand) AS strength
    FROM holdings a JOIN holdings b USING (customer_id) WHERE a.brand <> b.brand GROUP BY a.brand, b.brand
), scored AS (
    SELECT h.customer_id, p.other AS brand, max(strength) AS score,
           first(p.held ORDER BY strength DESC, p.held) AS because
    FROM holdings h JOIN pairs p ON p.held = h.brand
    WHERE NOT EXISTS (SELECT 1 FROM holdings o WHERE o.customer_id = h.customer_id AND o.brand = p.other)
    GROUP BY h.customer_id, p.other
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, brand)::INTEGER AS rank FROM scored
)
SELECT customer_id, rank, brand, because, score FROM ranked WHERE rank <= 3
"""

DEMAND_BACKTEST_JOB = MONTHLY + """
, known AS (SELECT *, (SELECT max(t) FROM indexed) - 5 AS cut FROM indexed WHERE doses IS NOT NULL
), pairs AS (
    SELECT customer_id, brand, regr_slope(doses, t) AS b, regr_intercept(doses, t) AS a, avg(doses) AS mean
    FROM known WHERE t <= cut GROUP BY customer_id, brand HAVING count(DISTINCT t) > 1
), brands AS (
    SELECT brand, regr_slope(doses, t) AS b, regr_intercept(doses, t) AS a FROM known WHERE t <= cut
    GROUP BY brand HAVING count(DISTINCT t) > 1
), later AS (
    SELECT k.brand, k.doses, p.a + p.b * t AS series, s.a + s.b * t AS of_brand, p.mean
    FROM known k JOIN pairs p USING (customer_id, brand) JOIN brands s ON s.brand = k.brand WHERE t > cut
), errors AS (
    SELECT brand, 'series' AS model, series - doses AS error FROM later
    UNION ALL SELECT brand, 'brand', of_brand - doses FROM later
    UNION ALL SELECT brand, 'mean', mean - doses FROM later
)
SELECT brand, model, count(*)::BIGINT AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM errors GROUP BY brand, model
"""

SALES_CHANGE_JOB = r"""
WITH latest AS (SELECT date_trunc('month', max(date)) AS month FROM dose_orders
), sides AS (
    SELECT upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand, customer_id, doses, gross,
           date >= month - INTERVAL 11 MONTH AS recent
    FROM dose_orders, latest WHERE date >= month - INTERVAL 23 MONTH AND doses IS NOT NULL AND gross IS NOT NULL
), totals AS (
    SELECT brand, customer_id, sum(doses) FILTER (NOT recent) AS q0, sum(gross) FILTER (NOT recent) AS g0,
           sum(doses) FILTER (recent) AS q1, sum(gross) FILTER (recent) AS g1 FROM sides GROUP BY ALL
)
SELECT brand, coalesce(sum(g0), 0) AS earlier_gross, coalesce(sum(g1), 0) AS recent_gross,
       coalesce(sum(g1) FILTER (g0 IS NULL), 0) AS new_customers, coalesce(-sum(g0) FILTER (g1 IS NULL), 0) AS lost_customers,
       coalesce(sum((q1 - q0) * g0 / q0) FILTER (q0 >= 1 AND g1 IS NOT NULL), 0) AS volume,
       coalesce(sum(g1 - q1 * g0 / q0) FILTER (q0 >= 1 AND g1 IS NOT NULL), 0) AS price,
       coalesce(sum(g1 - g0) FILTER (q0 < 1 AND g1 IS NOT NULL), 0) AS other
FROM totals GROUP BY brand
"""

STOCK_PLAN_JOB = r"""
WITH aged AS (
    SELECT upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand, customer_state, doses,
           datediff('month', date, (SELECT max(date) FROM dose_orders)) AS age
    FROM dose_orders
), quarters AS (
    SELECT brand, customer_state, w, coalesce(sum(doses) FILTER (age BETWEEN w AND w + 2), 0) AS late,
           coalesce(sum(doses) FILTER (age BETWEEN w + 3 AND w + 5), 0) AS early, max(age) AS oldest
    FROM aged, range(12) r(w) GROUP BY brand, customer_state, w
)
SELECT brand, customer_state, greatest(max(late), 0) AS stock, CASE WHEN max(oldest) >= 3 THEN greatest(max(early), 0) END AS hindsight,
       CASE WHEN max(oldest) >= 3 THEN sum(late) FILTER (w = 0) END AS actual
FROM quarters GROUP BY brand, customer_state
"""
