SELECT factor,
    count(*) AS value_count,
    first(value ORDER BY late_lines / lines, value) AS best_value,
    first(value ORDER BY late_lines / lines DESC, value) AS worst_value,
    min(late_pct) AS min_late_pct,
    max(late_pct) AS max_late_pct,
    round((100 * (max(late_lines / lines) - min(late_lines / lines)))::DECIMAL(30, 9), 2) AS spread_points
FROM {{late_rate_by_factor}}
GROUP BY factor
