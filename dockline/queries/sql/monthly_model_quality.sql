SELECT model_name, period,
    count(*) AS lines,
    avg(late::INT) AS late_share,
    avg(p_late) AS mean_score,
    avg((p_late - late::INT) ** 2) AS brier,
    (avg(mean_rank) FILTER (late) - (count(*) FILTER (late) + 1) / 2) / nullif(count(*) FILTER (NOT late), 0) AS roc_auc
FROM (
    SELECT model_name, period, late, p_late,
        rank() OVER (PARTITION BY model_name, period ORDER BY p_late)
            + (count(*) OVER (PARTITION BY model_name, period, p_late) - 1) / 2 AS mean_rank
    FROM {{scored_lines}}
)
GROUP BY model_name, period
