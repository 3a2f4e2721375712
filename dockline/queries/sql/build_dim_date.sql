SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date,
    day(full_date)::SMALLINT AS day_of_month,
    isodow(full_date)::SMALLINT AS day_of_week,
    dayname(full_date) AS day_name,
    week(full_date)::SMALLINT AS week_of_year,
    month(full_date)::SMALLINT AS month_number,
    monthname(full_date) AS month_name,
    quarter(full_date)::SMALLINT AS quarter,
    year(full_date)::SMALLINT AS year,
    (day_name IN ('Saturday', 'Sunday'))::TINYINT AS is_weekend
FROM (SELECT DISTINCT unnest([order_ts::DATE, shipping_ts::DATE]) AS full_date FROM {{dated_feed}})
WHERE full_date IS NOT NULL
