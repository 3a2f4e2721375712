-- The rank-sum form of the area, with tied scores sharing their mean rank.
SELECT model_name,
    count(*) FILTER (late) AS late_lines,
    count(*) FILTER (NOT late) AS other_lines,
    (sum(mean_rank) FILTER (late) - late_lines * (late_lines + 1) / 2) / nullif(late_lines * other_lines, 0) AS roc_auc
FROM (
    SELECT model_name, late,
        rank() OVER (PARTITION BY model_name ORDER BY p_late)
            + (count(*) OVER (PARTITION BY model_name, p_late) - 1) / 2 AS mean_rank
    FROM {{scored_lines}}
)
GROUP BY model_name
