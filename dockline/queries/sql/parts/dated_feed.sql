-- Every feed row with its two dates read.
WITH readable AS (
    SELECT text, try_strptime(text, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS moment
    FROM (SELECT order_date AS text FROM order_feed UNION SELECT shipping_date FROM order_feed)
    WHERE regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT order_feed.*, ordered.moment AS order_ts, shipped.moment AS shipping_ts,
    strftime(order_ts, '%Y%m%d')::BIGINT AS order_date_key,
    strftime(shipping_ts, '%Y%m%d')::BIGINT AS shipping_date_key
FROM order_feed
LEFT JOIN readable ordered ON ordered.text = order_date
LEFT JOIN readable shipped ON shipped.text = shipping_date
