SELECT file_id, record_no, order_item_id, order_id, order_date, customer_id, order_city, delivery_status, sales
FROM {{csv_type_conformance}}
