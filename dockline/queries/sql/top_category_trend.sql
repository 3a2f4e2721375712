WITH demand AS (
    SELECT * EXCLUDE (position), sum(coalesce(sales, 0)) OVER (PARTITION BY category_name) AS category_sales
    FROM {{category_demand_monthly}}
    WHERE category_name IS NOT NULL
)
SELECT try(make_date(year, month_number, 1)) AS period, * EXCLUDE (category_sales)
FROM demand
QUALIFY dense_rank() OVER (ORDER BY category_sales DESC, category_name) <= 8
