SELECT order_id,
    count(*) AS lines,
    count(*) FILTER (otif) AS otif_lines,
    count(*) FILTER (late) AS late_lines,
    count(*) FILTER (cancelled) AS cancelled_lines,
    bool_and(otif) AS is_otif,
    max(delay) AS worst_delay_days,
    coalesce(sum(sales), 0) AS total_sales,
    coalesce(sum(sales) FILTER (NOT otif), 0) AS sales_at_fault
FROM {{flagged_lines}}
GROUP BY order_id
