SELECT position, origin_market || ' → ' || destination_country AS route_label, avg_delay_days, late_pct
FROM {{top_problem_routes}}
WHERE position <= 15
