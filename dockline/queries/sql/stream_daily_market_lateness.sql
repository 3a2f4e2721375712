WITH reports AS (
    SELECT *, shipping_ts::DATE AS shipping_day
    FROM {{dated_feed}}
    WHERE order_item_id IS NOT NULL AND shipping_ts IS NOT NULL
    QUALIFY feed_pos = min(feed_pos) OVER (PARTITION BY order_item_id)
)
SELECT shipping_day, market,
    count(*) AS lines,
    count(*) FILTER (delivery_status = 'Late delivery') AS late_lines,
    coalesce(sum(sales), 0) AS total_sales,
    count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE - shipping_day > 7) AS slow_reports
FROM reports
GROUP BY ALL
