SELECT * FROM user_orders WHERE order_number > 1 AND days_since_prior_order IS NULL
