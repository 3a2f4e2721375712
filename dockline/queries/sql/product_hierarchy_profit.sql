WITH levels AS (
    SELECT 3 - bit_count(grouping(department_name, category_name, product_card_id))::INT AS depth,
        department_name, category_name, product_card_id,
        count(*) AS lines,
        sum(sales) AS total_sales,
        sum(order_profit_per_order) AS total_profit,
        round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct
    FROM {{flagged_lines}}
    JOIN dim_product USING (product_key)
    GROUP BY ROLLUP (department_name, category_name, product_card_id)
    HAVING count(*) > 0
)
SELECT own.* EXCLUDE (late_pct),
    round((100 * own.total_profit / nullif(own.total_sales, 0))::DECIMAL(30, 9), 2) AS margin_pct,
    round((100 * own.total_sales / nullif(parent.total_sales, 0))::DECIMAL(30, 9), 2) AS parent_share_pct,
    own.late_pct
FROM levels own
LEFT JOIN levels parent ON parent.depth = own.depth - 1
    AND (parent.depth < 1 OR parent.department_name IS NOT DISTINCT FROM own.department_name)
    AND (parent.depth < 2 OR parent.category_name IS NOT DISTINCT FROM own.category_name)
