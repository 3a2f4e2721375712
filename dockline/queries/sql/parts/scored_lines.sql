-- The latest scores of delivered lines, with the line.
SELECT *, date_trunc('month', scored_on)::DATE AS period
FROM {{latest_scores}}
JOIN {{flagged_lines}} USING (order_item_id)
WHERE delivered
