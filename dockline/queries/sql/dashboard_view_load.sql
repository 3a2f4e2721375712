SELECT unnest(['live', 'snapshot']) AS source, *
FROM (
    SELECT 'vw_shipping_mode_scorecard', position, shipping_mode_name, total_profit FROM {{shipping_mode_scorecard}}
    UNION ALL
    SELECT 'vw_market_performance', position, market, total_profit FROM {{market_performance}}
    UNION ALL
    SELECT 'vw_customer_segment_profitability', position, customer_segment, total_profit FROM {{segment_profitability}}
) served (view_name, position, label, total_profit)
