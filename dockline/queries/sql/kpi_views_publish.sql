SELECT view_name, row_count, counted::BIGINT AS counted, total_profit
FROM (
    SELECT 'vw_kpi_summary', count(*), sum(total_order_lines), sum(total_profit) FROM {{kpi_summary}}
    UNION ALL
    SELECT 'vw_shipping_mode_scorecard', count(*), sum(volume), sum(total_profit) FROM {{shipping_mode_scorecard}}
    UNION ALL
    SELECT 'vw_market_performance', count(*), sum(volume), sum(total_profit) FROM {{market_performance}}
    UNION ALL
    SELECT 'vw_category_demand_monthly', count(*), sum(order_lines), sum(profit) FROM {{category_demand_monthly}}
    UNION ALL
    SELECT 'vw_top_problem_routes', count(*), sum(shipment_count), NULL FROM {{top_problem_routes}}
    UNION ALL
    SELECT 'vw_customer_segment_profitability', count(*), sum(unique_orders), sum(total_profit)
    FROM {{segment_profitability}}
) totals (view_name, row_count, counted, total_profit)
