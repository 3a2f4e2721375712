WITH months AS (
    SELECT shipping_mode_name, date_trunc('month', full_date)::DATE AS period,
        count(*) AS lines, sum(otif::INT) AS otif_lines
    FROM {{flagged_lines}}
    JOIN dim_shipping_mode USING (shipping_mode_key)
    JOIN dim_date ON date_key = order_date_key
    GROUP BY ALL
)
SELECT this.shipping_mode_name, this.period, this.lines,
    round((100 * this.otif_lines / this.lines)::DECIMAL(30, 9), 2) AS otif_rate_pct,
    round((100 * sum(near.otif_lines) / sum(near.lines))::DECIMAL(30, 9), 2) AS trailing_otif_pct,
    round((
        100 * this.otif_lines / this.lines
        - max(100 * near.otif_lines / near.lines) FILTER (near.period = this.period - INTERVAL 1 MONTH)
    )::DECIMAL(30, 9), 2) AS change_points
FROM months this
JOIN months near ON near.shipping_mode_name = this.shipping_mode_name
    AND near.period BETWEEN this.period - INTERVAL 2 MONTH AND this.period
GROUP BY this.shipping_mode_name, this.period, this.lines, this.otif_lines
