WITH places AS (
    SELECT [city, state, country, market] AS place, min(geography_key) AS geography_key FROM dim_geography GROUP BY ALL
)
SELECT feed_pos, customer_key, product_key, shipping_mode_key,
    origin.geography_key AS order_geography_key, destination.geography_key AS customer_geography_key,
    (5 - list_count([customer_key, product_key, shipping_mode_key, order_geography_key, customer_geography_key]))::INT
        AS unresolved
FROM order_feed feed
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_card_id)
LEFT JOIN dim_shipping_mode USING (shipping_mode_name)
LEFT JOIN places origin ON origin.place IS NOT DISTINCT FROM [order_city, order_state, order_country, market]
LEFT JOIN places destination
    ON destination.place IS NOT DISTINCT FROM [feed.customer_city, feed.customer_state, feed.customer_country, market]
