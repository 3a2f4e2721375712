SELECT * EXCLUDE (flag_all_cost),
    max(total_cost) FILTER (threshold = 0.50) OVER (PARTITION BY model_name, shipping_mode_name) AS default_cost,
    flag_all_cost
FROM (
    SELECT model_name, shipping_mode_name, count(*) AS lines, threshold,
        25 * count(*) FILTER (flagged AND NOT late) + 150 * count(*) FILTER (late AND NOT flagged) AS total_cost,
        count(*) FILTER (flagged) AS flagged_lines,
        25 * count(*) FILTER (NOT late) AS flag_all_cost
    FROM {{decisions}}
    JOIN dim_shipping_mode USING (shipping_mode_key)
    WHERE threshold % 0.02 = 0
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY model_name, shipping_mode_name ORDER BY total_cost, threshold) = 1
