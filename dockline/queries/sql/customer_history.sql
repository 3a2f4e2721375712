WITH seen AS (
    SELECT NULL AS feed_pos, NULL AS received_at, * EXCLUDE (customer_key)
    FROM dim_customer
    QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)
    UNION ALL
    SELECT feed_pos, received_at,
        customer_id, customer_segment, customer_city, customer_state, customer_country, customer_zipcode
    FROM order_feed
    WHERE customer_id IS NOT NULL
), compared AS (
    SELECT *, [customer_segment, customer_city, customer_state, customer_country, customer_zipcode] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY feed_pos NULLS FIRST) AS is_change
    FROM seen
), counted AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY customer_id ORDER BY feed_pos NULLS FIRST) AS version
    FROM compared
)
SELECT customer_id, version, customer_segment, customer_city, customer_state, customer_country, customer_zipcode,
    min(feed_pos) AS valid_from_pos, lead(min(feed_pos)) OVER later AS valid_to_pos,
    arg_min(received_at, feed_pos) AS valid_from, lead(arg_min(received_at, feed_pos)) OVER later AS valid_to,
    lead(version) OVER later IS NULL AS is_current, max(feed_rows) AS feed_rows
FROM (SELECT *, count(feed_pos) OVER (PARTITION BY customer_id, version) AS feed_rows FROM counted)
WHERE is_change
GROUP BY customer_id, version, customer_segment, customer_city, customer_state, customer_country, customer_zipcode
WINDOW later AS (PARTITION BY customer_id ORDER BY version)
