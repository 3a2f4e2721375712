SELECT delivery_status,
    CASE sign(delay) WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' WHEN -1 THEN 'early' ELSE 'unknown' END AS days_verdict,
    count(*) AS lines,
    count(*) FILTER (late_delivery_risk <> late::INT) AS flag_conflicts,
    count(*) FILTER (days_for_shipping_real <> shipped.full_date - ordered.full_date) AS date_conflicts,
    count(*) FILTER (shipped.full_date < ordered.full_date) AS shipped_before_ordered
FROM {{flagged_lines}}
LEFT JOIN dim_date ordered ON ordered.date_key = order_date_key
LEFT JOIN dim_date shipped ON shipped.date_key = shipping_date_key
GROUP BY ALL
