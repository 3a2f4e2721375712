SELECT model_name,
    count(*) FILTER (NOT late AND p_late <= 0.5) AS tn,
    count(*) FILTER (NOT late AND p_late > 0.5) AS fp,
    count(*) FILTER (late AND p_late <= 0.5) AS fn,
    count(*) FILTER (late AND p_late > 0.5) AS tp,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM {{scored_lines}}
GROUP BY model_name
