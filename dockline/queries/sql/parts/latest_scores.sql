-- Each model's last usable score for each line.
SELECT DISTINCT *, (scored_at AT TIME ZONE 'UTC')::DATE AS scored_on
FROM score_log
WHERE p_late BETWEEN 0 AND 1 AND order_item_id IS NOT NULL
QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, order_item_id)
