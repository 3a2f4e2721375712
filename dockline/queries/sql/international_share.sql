SELECT count(*) AS lines, count(*) FILTER (is_international = 1) AS international_lines,
    100 * avg(is_international) AS international_pct
FROM {{training_set}}
