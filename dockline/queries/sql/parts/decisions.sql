-- Every scored line at every cutoff from 0.20 to 0.80, and whether it is predicted late there.
SELECT *, (hundredths * 0.01)::DECIMAL(3, 2) AS threshold, p_late >= hundredths / 100 AS flagged
FROM (SELECT model_name, shipping_mode_key, late, p_late, unnest(range(20, 81)) AS hundredths FROM {{scored_lines}})
