WITH lines AS {{csv_type_conformance}}
SELECT 'fact_orders' AS table_name, count(DISTINCT order_item_id) AS row_count FROM lines
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM lines
UNION ALL SELECT 'dim_product', count(DISTINCT product_card_id) FROM lines
UNION ALL SELECT 'dim_shipping_mode', count(DISTINCT shipping_mode_name) FROM lines
UNION ALL SELECT 'dim_date', count(seen)
FROM (SELECT order_date::DATE AS seen FROM lines UNION SELECT shipping_date::DATE FROM lines)
UNION ALL SELECT 'dim_geography', count(*)
FROM (
    SELECT order_city, order_state, order_country, market FROM lines
    UNION SELECT customer_city, customer_state, customer_country, market FROM lines
)
UNION ALL SELECT 'quarantine', count(*) FROM {{csv_reject_quarantine}}
