SELECT model_name, threshold, total_cost, "precision", recall, f1,
    max(total_cost) FILTER (threshold = 0.50) OVER (PARTITION BY model_name) AS default_cost,
    default_cost - total_cost AS saving,
    if(default_cost = 0, 0, 100 * saving / default_cost) AS saving_pct
FROM {{threshold_cost_sweep}}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold) = 1
