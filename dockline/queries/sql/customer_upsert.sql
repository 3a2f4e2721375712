WITH latest AS (
    SELECT customer_id, customer_segment, customer_city, customer_state, customer_country, customer_zipcode,
        min(feed_pos) OVER (PARTITION BY customer_id) AS first_pos
    FROM order_feed
    WHERE customer_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY customer_id)
), updated AS (
    SELECT customer_key, latest.* EXCLUDE (first_pos) FROM latest JOIN dim_customer USING (customer_id)
    EXCEPT SELECT * FROM dim_customer
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN updated USING (customer_key)
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY first_pos),
    * EXCLUDE (first_pos), 'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_id)
