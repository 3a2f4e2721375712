SELECT (row_number() OVER (ORDER BY otif_rate_pct, market NULLS FIRST))::INT AS position,
    market, volume, otif_rate_pct, margin_pct
FROM {{market_performance}}
