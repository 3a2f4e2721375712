-- Each model's quality, counts and cost at every cutoff from 0.20 to 0.80.
SELECT model_name, threshold,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    tp, fp, fn, tn, 25 * fp + 150 * fn AS total_cost
FROM (
    SELECT model_name, threshold,
        count(*) FILTER (late AND flagged) AS tp,
        count(*) FILTER (NOT late AND flagged) AS fp,
        count(*) FILTER (late AND NOT flagged) AS fn,
        count(*) FILTER (NOT late AND NOT flagged) AS tn
    FROM {{decisions}}
    GROUP BY ALL
)
