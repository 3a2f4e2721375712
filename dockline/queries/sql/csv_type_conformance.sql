SELECT * EXCLUDE (order_zipcode, product_category_id) REPLACE (
    try_cast(order_item_id AS BIGINT) AS order_item_id,
    try_cast(order_id AS BIGINT) AS order_id,
    CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(order_date, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S'])
    END AS order_date,
    CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(shipping_date, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S'])
    END AS shipping_date,
    try_cast(customer_id AS BIGINT) AS customer_id,
    try_cast(latitude AS DECIMAL(10,6)) AS latitude,
    try_cast(longitude AS DECIMAL(10,6)) AS longitude,
    try_cast(product_card_id AS BIGINT) AS product_card_id,
    try_cast(product_price AS DECIMAL(10,2)) AS product_price,
    try_cast(product_status AS SMALLINT) AS product_status,
    try_cast(category_id AS BIGINT) AS category_id,
    try_cast(department_id AS BIGINT) AS department_id,
    try_cast(days_for_shipping_real AS SMALLINT) AS days_for_shipping_real,
    try_cast(days_for_shipping_scheduled AS SMALLINT) AS days_for_shipping_scheduled,
    try_cast(late_delivery_risk AS TINYINT) AS late_delivery_risk,
    try_cast(order_item_quantity AS SMALLINT) AS order_item_quantity,
    try_cast(order_item_product_price AS DECIMAL(10,2)) AS order_item_product_price,
    try_cast(order_item_discount AS DECIMAL(10,2)) AS order_item_discount,
    try_cast(order_item_discount_rate AS DECIMAL(6,4)) AS order_item_discount_rate,
    try_cast(order_item_total AS DECIMAL(12,2)) AS order_item_total,
    try_cast(sales AS DECIMAL(12,2)) AS sales,
    try_cast(order_profit_per_order AS DECIMAL(12,2)) AS order_profit_per_order,
    try_cast(order_item_profit_ratio AS DECIMAL(6,4)) AS order_item_profit_ratio,
    try_cast(benefit_per_order AS DECIMAL(12,2)) AS benefit_per_order,
    try_cast(sales_per_customer AS DECIMAL(12,2)) AS sales_per_customer
)
FROM {{csv_extract_read}}
ANTI JOIN {{csv_reject_quarantine}} USING (file_id, record_no)
