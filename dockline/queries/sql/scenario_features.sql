WITH choices AS (
    SELECT map(list(domain), list(entries)) AS allowed
    FROM (SELECT domain, list(value ORDER BY position) AS entries FROM {{dim_values}} GROUP BY domain)
), completed AS (
    SELECT scenario_id, allowed,
        coalesce(shipping_mode_name, allowed['shipping_modes'][1]) AS shipping_mode_name,
        coalesce(customer_segment, allowed['segments'][1]) AS customer_segment,
        coalesce(category_name, allowed['categories'][1]) AS category_name,
        coalesce(origin_market, allowed['markets'][1]) AS origin_market,
        coalesce(payment_type, allowed['payment_types'][1]) AS payment_type,
        coalesce(days_for_shipping_scheduled, 2) AS days_for_shipping_scheduled,
        coalesce(order_item_quantity, 1) AS order_item_quantity,
        coalesce(sales, 120) AS sales,
        coalesce(order_profit_per_order, 15) AS order_profit_per_order,
        coalesce(order_item_discount_rate, 0.05) AS order_item_discount_rate,
        NULL AS order_item_discount,
        coalesce(order_day_of_week, 1) AS order_day_of_week,
        coalesce(order_month, 1) AS order_month,
        NULL AS order_quarter,
        coalesce(is_international::INT, 0) AS is_international
    FROM (SELECT DISTINCT *, (SELECT allowed FROM choices) AS allowed FROM order_scenarios)
), checked AS (
    SELECT * EXCLUDE (allowed), coalesce(
        shipping_mode_name IN allowed['shipping_modes']
        AND customer_segment IN allowed['segments']
        AND category_name IN allowed['categories']
        AND origin_market IN allowed['markets']
        AND payment_type IN allowed['payment_types']
        AND days_for_shipping_scheduled BETWEEN 0 AND 10
        AND order_item_quantity BETWEEN 1 AND 50
        AND sales BETWEEN 0 AND 10000
        AND order_profit_per_order BETWEEN -500 AND 2000
        AND order_item_discount_rate BETWEEN 0 AND 1
        AND order_day_of_week BETWEEN 1 AND 7
        AND order_month BETWEEN 1 AND 12,
        false
    ) AS is_valid
    FROM completed
)
SELECT * REPLACE (
    -- Half to even: a half above an even cent goes down.
    CASE WHEN is_valid THEN
        round(sales * order_item_discount_rate, 2) - if(sales * order_item_discount_rate % 0.02 = 0.005, 0.01, 0)
    END AS order_item_discount,
    if(is_valid, ceil(order_month / 3)::SMALLINT, NULL) AS order_quarter
)
FROM checked
