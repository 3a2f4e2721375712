WITH levels AS (
    SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature, value FROM {{categorical_values}})
), inputs AS (
    SELECT DISTINCT scenario_id, feature, coalesce(given, 'UNKNOWN') AS value
    FROM order_scenarios UNPIVOT INCLUDE NULLS (
        given FOR feature IN (shipping_mode_name, customer_segment, category_name, origin_market, payment_type)
    )
)
SELECT inputs.*, (SELECT count(*) FROM levels WHERE levels.feature = inputs.feature)::INT AS width, slot
FROM inputs
LEFT JOIN levels USING (feature, value)
