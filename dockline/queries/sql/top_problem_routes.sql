SELECT (row_number() OVER (
        ORDER BY avg_delay_days DESC NULLS LAST, origin_market NULLS FIRST, destination_country NULLS FIRST
    ))::INT AS position, *
FROM (
    SELECT origin.market AS origin_market, destination.country AS destination_country,
        count(*) AS shipment_count,
        round(avg(delay)::DECIMAL(30, 9), 2) AS avg_delay_days,
        round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct
    FROM {{flagged_lines}}
    JOIN dim_geography origin ON origin.geography_key = order_geography_key
    JOIN dim_geography destination ON destination.geography_key = customer_geography_key
    GROUP BY ALL
    HAVING count(*) >= 50
)
QUALIFY position <= 20
