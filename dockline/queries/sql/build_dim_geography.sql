WITH places AS (
    SELECT *
    FROM (
        SELECT 0, feed_pos, order_city, order_state, order_country, market, order_region FROM order_feed
        UNION ALL
        SELECT 1, feed_pos, customer_city, customer_state, customer_country, market, NULL FROM order_feed
    ) mentions (turn, feed_pos, city, state, country, market, region)
    QUALIFY row_number() OVER (PARTITION BY city, state, country, market ORDER BY turn, feed_pos) = 1
), points AS (
    SELECT order_city, order_country, latitude, longitude
    FROM order_feed
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_city, order_country ORDER BY feed_pos) = 1
)
SELECT row_number() OVER (ORDER BY turn, feed_pos) AS geography_key,
    city, state, country, market, region, latitude, longitude
FROM places
LEFT JOIN points ON city IS NOT DISTINCT FROM order_city AND country IS NOT DISTINCT FROM order_country
