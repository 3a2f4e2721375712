-- The extracts' headers, with the warehouse column, type and width of each.
SELECT *, header NOT IN ('Order Zipcode', 'Product Category Id') AS is_required
FROM (VALUES
    ('Order Item Id', 'order_item_id', 'bigint', NULL),
    ('Order Id', 'order_id', 'bigint', NULL),
    ('order date (DateOrders)', 'order_date', 'date', NULL),
    ('shipping date (DateOrders)', 'shipping_date', 'date', NULL),
    ('Shipping Mode', 'shipping_mode_name', 'text', 50),
    ('Customer Id', 'customer_id', 'bigint', NULL),
    ('Customer Segment', 'customer_segment', 'text', 50),
    ('Customer City', 'customer_city', 'text', 100),
    ('Customer State', 'customer_state', 'text', 50),
    ('Customer Country', 'customer_country', 'text', 50),
    ('Customer Zipcode', 'customer_zipcode', 'text', 20),
    ('Market', 'market', 'text', 50),
    ('Order Region', 'order_region', 'text', 100),
    ('Order Country', 'order_country', 'text', 100),
    ('Order State', 'order_state', 'text', 100),
    ('Order City', 'order_city', 'text', 100),
    ('Order Zipcode', 'order_zipcode', 'text', NULL),
    ('Latitude', 'latitude', 'decimal(10,6)', NULL),
    ('Longitude', 'longitude', 'decimal(10,6)', NULL),
    ('Product Card Id', 'product_card_id', 'bigint', NULL),
    ('Product Name', 'product_name', 'text', 255),
    ('Product Price', 'product_price', 'decimal(10,2)', NULL),
    ('Product Status', 'product_status', 'smallint', NULL),
    ('Category Id', 'category_id', 'bigint', NULL),
    ('Category Name', 'category_name', 'text', 100),
    ('Department Id', 'department_id', 'bigint', NULL),
    ('Department Name', 'department_name', 'text', 100),
    ('Product Category Id', 'product_category_id', 'bigint', NULL),
    ('Order Status', 'order_status', 'text', 50),
    ('Delivery Status', 'delivery_status', 'text', 50),
    ('Type', 'payment_type', 'text', 50),
    ('Days for shipping (real)', 'days_for_shipping_real', 'smallint', NULL),
    ('Days for shipment (scheduled)', 'days_for_shipping_scheduled', 'smallint', NULL),
    ('Late_delivery_risk', 'late_delivery_risk', 'tinyint', NULL),
    ('Order Item Quantity', 'order_item_quantity', 'smallint', NULL),
    ('Order Item Product Price', 'order_item_product_price', 'decimal(10,2)', NULL),
    ('Order Item Discount', 'order_item_discount', 'decimal(10,2)', NULL),
    ('Order Item Discount Rate', 'order_item_discount_rate', 'decimal(6,4)', NULL),
    ('Order Item Total', 'order_item_total', 'decimal(12,2)', NULL),
    ('Sales', 'sales', 'decimal(12,2)', NULL),
    ('Order Profit Per Order', 'order_profit_per_order', 'decimal(12,2)', NULL),
    ('Order Item Profit Ratio', 'order_item_profit_ratio', 'decimal(6,4)', NULL),
    ('Benefit per order', 'benefit_per_order', 'decimal(12,2)', NULL),
    ('Sales per customer', 'sales_per_customer', 'decimal(12,2)', NULL)
) expected (header, column_name, kind, width)
