SELECT is_late, count(*) AS lines,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9), 2) AS share_pct,
    sum(count(*)) OVER () / (2 * count(*)) AS class_weight
FROM {{training_set}}
GROUP BY is_late
