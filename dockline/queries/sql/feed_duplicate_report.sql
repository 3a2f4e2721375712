WITH versions AS (
    SELECT order_item_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (feed_pos, received_at) FROM order_feed)
    GROUP BY order_item_id
)
SELECT order_item_id, count(*) AS row_count, version_count,
    min(feed_pos) AS first_feed_pos,
    max(feed_pos) AS last_feed_pos,
    arg_min_null(delivery_status, feed_pos) AS kept_status,
    arg_max_null(delivery_status, feed_pos) AS latest_status,
    arg_max_null(sales, feed_pos) - arg_min_null(sales, feed_pos) AS sales_change
FROM order_feed
JOIN versions USING (order_item_id)
GROUP BY ALL
HAVING count(*) > 1
