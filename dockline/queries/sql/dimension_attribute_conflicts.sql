WITH observed AS (
    SELECT 'customer' AS dimension, customer_id AS natural_id, feed_pos,
        unnest(['customer_segment', 'customer_city', 'customer_state', 'customer_country', 'customer_zipcode'])
            AS attribute,
        unnest([customer_segment, customer_city, customer_state, customer_country, customer_zipcode]) AS value
    FROM order_feed
    UNION ALL
    SELECT 'product', product_card_id, feed_pos,
        unnest([
            'product_name', 'product_price', 'product_status',
            'category_id', 'category_name', 'department_id', 'department_name'
        ]),
        unnest([
            product_name, product_price::VARCHAR, product_status::VARCHAR,
            category_id::VARCHAR, category_name, department_id::VARCHAR, department_name
        ])
    FROM order_feed
), compared AS (
    SELECT *, value IS DISTINCT FROM
        first_value(value) OVER (PARTITION BY dimension, natural_id, attribute ORDER BY feed_pos) AS differs
    FROM observed
    WHERE natural_id IS NOT NULL
)
SELECT dimension, natural_id, attribute,
    count(DISTINCT [value]) AS value_count,
    count(*) FILTER (differs) AS overruled_rows,
    min(feed_pos) FILTER (differs) AS first_conflict_pos
FROM compared
GROUP BY ALL
HAVING bool_or(differs)
