WITH placed AS (
    SELECT shipping_mode_name, market, on_time,
        days_for_shipping_real::INT AS taken,
        days_for_shipping_scheduled::INT AS promised,
        count(*) OVER (PARTITION BY shipping_mode_name, market) AS total,
        row_number() OVER (PARTITION BY shipping_mode_name, market ORDER BY taken) AS place,
        count(*) OVER (PARTITION BY shipping_mode_name, market, promised) AS same_promise
    FROM {{flagged_lines}}
    JOIN dim_shipping_mode USING (shipping_mode_key)
    JOIN dim_geography ON geography_key = order_geography_key
    WHERE delivered AND delay IS NOT NULL
), with_need AS (
    SELECT *, min(taken) FILTER (10 * place >= 9 * total) OVER (PARTITION BY shipping_mode_name, market) AS needed
    FROM placed
)
SELECT shipping_mode_name, market,
    count(*) AS lines,
    first(promised ORDER BY same_promise DESC, promised) AS usual_promise_days,
    round((100 * avg(on_time::INT))::DECIMAL(30, 9), 2) AS on_time_pct,
    min(taken) FILTER (2 * place >= total) AS median_days,
    min(needed) AS needed_promise_days,
    round((100 * avg((taken <= needed)::INT))::DECIMAL(30, 9), 2) AS on_time_pct_after
FROM with_need
GROUP BY ALL
