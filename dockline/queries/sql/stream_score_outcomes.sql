SELECT model_name, period,
    count(*) FILTER (late AND p_late >= 0.3) AS tp,
    count(*) FILTER (NOT late AND p_late >= 0.3) AS fp,
    count(*) FILTER (late AND p_late < 0.3) AS fn,
    count(*) FILTER (NOT late AND p_late < 0.3) AS tn,
    25 * fp + 150 * fn AS total_cost
FROM {{scored_lines}}
GROUP BY model_name, period
