WITH factors AS (
    SELECT late, market, shipping_mode_name, customer_segment, category_name, payment_type, quarter::VARCHAR AS quarter
    FROM {{flagged_lines}}
    LEFT JOIN dim_geography ON geography_key = order_geography_key
    LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_date ON date_key = order_date_key
)
SELECT factor, value, count(*) AS lines, count(*) FILTER (late) AS late_lines,
    round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct
FROM (UNPIVOT factors ON COLUMNS(* EXCLUDE (late)) INTO NAME factor VALUE value)
GROUP BY ALL
HAVING count(*) >= 50
