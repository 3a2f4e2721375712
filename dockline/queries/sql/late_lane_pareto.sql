SELECT *,
    row_number() OVER worst_first AS position,
    (sum(late_lines) OVER worst_first)::BIGINT AS cumulative_late_lines,
    round((100 * cumulative_late_lines / sum(late_lines) OVER ())::DECIMAL(30, 9), 2) AS cumulative_late_pct
FROM (
    SELECT order_geography_key, customer_geography_key,
        origin.city AS origin_city, destination.city AS destination_city,
        count(*) AS lines, count(*) FILTER (late) AS late_lines
    FROM {{flagged_lines}}
    JOIN dim_geography origin ON origin.geography_key = order_geography_key
    JOIN dim_geography destination ON destination.geography_key = customer_geography_key
    GROUP BY ALL
    HAVING bool_or(late)
)
WINDOW worst_first AS (ORDER BY late_lines DESC, order_geography_key, customer_geography_key)
