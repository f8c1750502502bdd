SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count
FROM user_orders GROUP BY order_dow, order_hour_of_day
