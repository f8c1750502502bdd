SELECT days_since_prior_order, count(*) AS order_count FROM user_orders GROUP BY days_since_prior_order
