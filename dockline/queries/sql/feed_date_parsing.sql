SELECT feed_pos, order_ts, shipping_ts, order_date_key, shipping_date_key
FROM {{dated_feed}}
