SELECT calendar.full_date, shipping_mode_name,
    count(*) AS open_lines,
    count(*) FILTER (calendar.full_date - ordered.full_date >= days_for_shipping_scheduled) AS overdue_lines,
    coalesce(sum(sales), 0) AS open_sales
FROM {{flagged_lines}}
JOIN dim_shipping_mode USING (shipping_mode_key)
JOIN dim_date ordered ON ordered.date_key = order_date_key
JOIN dim_date shipped ON shipped.date_key = shipping_date_key
JOIN (SELECT DISTINCT full_date FROM dim_date) calendar
    ON calendar.full_date >= ordered.full_date AND calendar.full_date < shipped.full_date
WHERE NOT cancelled
GROUP BY ALL
