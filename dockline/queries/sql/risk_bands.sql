SELECT DISTINCT score_id, order_item_id, model_name, p_late,
    CASE WHEN p_late BETWEEN 0.5 AND 1 THEN 'LATE' WHEN p_late BETWEEN 0 AND 1 THEN 'ON-TIME' END AS outcome,
    CASE
        WHEN p_late BETWEEN 0.7 AND 1 THEN 'high'
        WHEN p_late BETWEEN 0.4 AND 1 THEN 'moderate'
        WHEN p_late BETWEEN 0 AND 1 THEN 'low'
    END AS risk_band
FROM score_log
