SELECT (row_number() OVER (ORDER BY coalesce(sum(sales), 0) DESC, category_name))::INT AS position,
    category_name,
    coalesce(sum(sales), 0) AS total_sales
FROM fact_orders
JOIN dim_date ON date_key = order_date_key
JOIN dim_product USING (product_key)
WHERE category_name IS NOT NULL
GROUP BY category_name
QUALIFY position <= 8
