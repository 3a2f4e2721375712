-- Every record of every extract, with the text under each header and any fault in its form.
WITH lines AS {{extract_lines}}, records AS (
    SELECT line.file_id, line.record_no, line.raw_record, header.fields AS names,
        list_transform(line.fields, lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, field))
            AS texts
    FROM lines line
    JOIN lines header ON header.file_id = line.file_id AND header.record_no = 0
    WHERE line.record_no > 0
)
SELECT file_id, record_no, raw_record,
    CASE
        WHEN NOT list_has_all(names, (SELECT list(header) FROM {{expected_headers}} WHERE is_required))
            THEN 'missing_header'
        WHEN len(texts) IS DISTINCT FROM len(names) THEN 'malformed'
    END AS form_fault,
    texts[list_position(names, 'Order Item Id')] AS order_item_id,
    texts[list_position(names, 'Order Id')] AS order_id,
    texts[list_position(names, 'order date (DateOrders)')] AS order_date,
    texts[list_position(names, 'shipping date (DateOrders)')] AS shipping_date,
    texts[list_position(names, 'Shipping Mode')] AS shipping_mode_name,
    texts[list_position(names, 'Customer Id')] AS customer_id,
    texts[list_position(names, 'Customer Segment')] AS customer_segment,
    texts[list_position(names, 'Customer City')] AS customer_city,
    texts[list_position(names, 'Customer State')] AS customer_state,
    texts[list_position(names, 'Customer Country')] AS customer_country,
    texts[list_position(names, 'Customer Zipcode')] AS customer_zipcode,
    texts[list_position(names, 'Market')] AS market,
    texts[list_position(names, 'Order Region')] AS order_region,
    texts[list_position(names, 'Order Country')] AS order_country,
    texts[list_position(names, 'Order State')] AS order_state,
    texts[list_position(names, 'Order City')] AS order_city,
    texts[list_position(names, 'Order Zipcode')] AS order_zipcode,
    texts[list_position(names, 'Latitude')] AS latitude,
    texts[list_position(names, 'Longitude')] AS longitude,
    texts[list_position(names, 'Product Card Id')] AS product_card_id,
    texts[list_position(names, 'Product Name')] AS product_name,
    texts[list_position(names, 'Product Price')] AS product_price,
    texts[list_position(names, 'Product Status')] AS product_status,
    texts[list_position(names, 'Category Id')] AS category_id,
    texts[list_position(names, 'Category Name')] AS category_name,
    texts[list_position(names, 'Department Id')] AS department_id,
    texts[list_position(names, 'Department Name')] AS department_name,
    texts[list_position(names, 'Product Category Id')] AS product_category_id,
    texts[list_position(names, 'Order Status')] AS order_status,
    texts[list_position(names, 'Delivery Status')] AS delivery_status,
    texts[list_position(names, 'Type')] AS payment_type,
    texts[list_position(names, 'Days for shipping (real)')] AS days_for_shipping_real,
    texts[list_position(names, 'Days for shipment (scheduled)')] AS days_for_shipping_scheduled,
    texts[list_position(names, 'Late_delivery_risk')] AS late_delivery_risk,
    texts[list_position(names, 'Order Item Quantity')] AS order_item_quantity,
    texts[list_position(names, 'Order Item Product Price')] AS order_item_product_price,
    texts[list_position(names, 'Order Item Discount')] AS order_item_discount,
    texts[list_position(names, 'Order Item Discount Rate')] AS order_item_discount_rate,
    texts[list_position(names, 'Order Item Total')] AS order_item_total,
    texts[list_position(names, 'Sales')] AS sales,
    texts[list_position(names, 'Order Profit Per Order')] AS order_profit_per_order,
    texts[list_position(names, 'Order Item Profit Ratio')] AS order_item_profit_ratio,
    texts[list_position(names, 'Benefit per order')] AS benefit_per_order,
    texts[list_position(names, 'Sales per customer')] AS sales_per_customer
FROM records
