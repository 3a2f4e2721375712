SELECT view_name AS artifact, 'view' AS kind, row_count, total_profit, NULL AS first_entry, NULL AS last_entry
FROM {{kpi_views_publish}}
UNION ALL
SELECT domain, 'list', count(value), NULL, arg_min(value, position), arg_max(value, position)
FROM unnest(['shipping_modes', 'segments', 'categories', 'markets', 'payment_types']) domains (domain)
LEFT JOIN {{dim_values}} USING (domain)
GROUP BY domain
