"""Reference SQL (DuckDB dialect) for the review queries that need no stemming."""

REVIEWS = r"""
WITH reviews AS (
    SELECT DISTINCT ON (review_id) review_id, overall, reviewText AS text, asin AS sku,
           reviewerID AS reviewer_id,
           CASE WHEN regexp_full_match(regexp_replace(reviewTime, '^\s+|\s+$', '', 'g'),
                                       '\d{1,2} \d{1,2}, \d{4}')
                THEN try_strptime(regexp_replace(reviewTime, '^\s+|\s+$', '', 'g'), '%m %d, %Y')::DATE
           END AS date
    FROM product_reviews
), words AS (
    SELECT review_id,
           list_filter(
               list_transform(
                   regexp_extract_all(
                       regexp_replace(coalesce(text, ''), '(^|[\s\p{Z}])(?i:https?://|www\.)[^\s\p{Z}]*', ' ', 'g'),
                       '[\p{L}\p{Nd}''\-]+'),
                   lambda t: regexp_replace(t, '^[''\-]+|[''\-]+$', '', 'g')),
               lambda t: regexp_matches(t, '\p{L}')) AS tokens
    FROM reviews
)
"""

REVIEW_TOKENS = REVIEWS + """
SELECT review_id, (i)::INTEGER AS position, tokens[i] AS token
FROM words, range(1, len(tokens) + 1) r(i)
"""

DOCUMENT_LENGTH = REVIEWS + """
SELECT review_id, len(tokens)::INTEGER AS n_tokens FROM words
"""

DOCUMENT_TERMS = REVIEWS + """
, terms AS (SELECT review_id, lower(unnest(tokens)) AS term FROM words)
SELECT review_id, term, count(*)::INTEGER AS count
FROM terms WHERE term NOT IN (SELECT term FROM stop_terms)
GROUP BY review_id, term
"""

PRODUCT_COUNT = REVIEWS + """
SELECT count(*)::BIGINT AS n_reviews, count(DISTINCT sku)::BIGINT AS n_products FROM reviews
"""

REVIEWS_PER_RATING = REVIEWS + """
SELECT overall, count(*)::BIGINT AS n FROM reviews GROUP BY overall
"""

PRODUCT_MEAN_RATING = REVIEWS + """
SELECT sku, count(overall)::BIGINT AS n_rated, avg(overall) AS mean_rating FROM reviews GROUP BY sku
"""

PRODUCT_POSITIVE_SHARE = REVIEWS + """
, shares AS (
    SELECT sku, count(*) FILTER (WHERE overall >= 4)::BIGINT AS pos, count(*)::BIGINT AS tot
    FROM reviews WHERE overall IS NOT NULL GROUP BY sku
)
SELECT sku, pos, tot, pos / tot::DOUBLE AS pct, (rank() OVER (ORDER BY pos / tot::DOUBLE))::INTEGER AS rank
FROM shares
"""

REVIEWER_ACTIVITY = REVIEWS + """
SELECT reviewer_id, count(*)::BIGINT AS n_reviews, count(DISTINCT sku)::BIGINT AS n_products,
       count(overall)::BIGINT AS n_rated, avg(overall) AS mean_rating,
       min(date) AS first_date, max(date) AS last_date
FROM reviews GROUP BY reviewer_id
"""

REVIEW_RATING_TREND = REVIEWS + """
, monthly AS (
    SELECT sku, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS n_reviews,
           count(overall)::BIGINT AS n_rated, avg(overall) AS mean_rating
    FROM reviews GROUP BY ALL
)
SELECT sku, month, n_reviews, n_rated, mean_rating,
       regr_slope(mean_rating, (year(month) * 12 + month(month))::DOUBLE) OVER (PARTITION BY sku) AS rating_slope
FROM monthly
"""

RAW_WORDS = REVIEWS + r"""
, raw_words AS (
    SELECT review_id, sku,
           regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}]+(?:[''\-]+[\p{L}\p{Nd}]+)*|[^\s\p{Z}]') AS tokens
    FROM reviews
)
"""

REVIEW_TOKENS_RAW = RAW_WORDS + """
SELECT review_id, (i)::INTEGER AS position, tokens[i] AS token
FROM raw_words, range(1, len(tokens) + 1) r(i)
"""

PRODUCT_TOP_TERMS = RAW_WORDS + """
, terms AS (SELECT sku, lower(unnest(tokens)) AS term FROM raw_words)
, counts AS (
    SELECT sku, term, count(*)::BIGINT AS count
    FROM terms WHERE term NOT IN (SELECT term FROM stop_terms) GROUP BY sku, term
)
SELECT sku, rank, term, count FROM (
    SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY count DESC, term))::INTEGER AS rank, term, count
    FROM counts
) WHERE rank <= 10
"""

REVIEW_PHRASES = REVIEWS + """
, terms AS (
    SELECT review_id, overall, list_transform(tokens, lambda t: lower(t)) AS t FROM reviews JOIN words USING (review_id)
), pairs AS (
    SELECT review_id, overall, t[i] AS first, t[i + 1] AS second FROM terms, range(1, len(t)) r(i)
    WHERE t[i] NOT IN (SELECT term FROM stop_terms) AND t[i + 1] NOT IN (SELECT term FROM stop_terms)
), per_review AS (
    SELECT review_id, first, second, count(*) AS n, max(overall) AS overall FROM pairs GROUP BY review_id, first, second
), phrases AS (
    SELECT first, second, sum(n) AS a, count(*) AS n_reviews, avg(overall) AS mean_rating,
           sum(sum(n)) OVER (PARTITION BY first) - sum(n) AS b,
           sum(sum(n)) OVER (PARTITION BY second) - sum(n) AS c, sum(sum(n)) OVER () AS total
    FROM per_review GROUP BY first, second
)
SELECT first || ' ' || second AS phrase, a::BIGINT AS count, n_reviews::BIGINT AS n_reviews, mean_rating,
       ln((a + 0.5) * (total - a - b - c + 0.5) / ((b + 0.5) * (c + 0.5))) AS strength
FROM phrases
"""
