WITH counts AS {{confusion_matrix}}, classes AS (
    SELECT model_name, label, hits, support,
        if(hits = 0, 0, hits / predicted) AS "precision",
        if(hits = 0, 0, hits / support) AS recall,
        if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM (
        SELECT model_name, 'late' AS label, tp AS hits, tp + fp AS predicted, tp + fn AS support FROM counts
        UNION ALL
        SELECT model_name, 'on-time', tn, tn + fn, tn + fp FROM counts
    )
)
SELECT model_name, label, "precision", recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', sum(hits) / sum(support) AS correct, correct, correct, sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg',
    weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
