WITH triples AS (SELECT DISTINCT order_id, user_id, order_number FROM user_orders),
known AS (SELECT * FROM triples WHERE order_id IN (SELECT order_id FROM triples GROUP BY order_id HAVING count(*) = 1)),
lines AS (
  SELECT DISTINCT k.user_id, l.product_id, l.order_id, k.order_number
  FROM order_products_prior l JOIN known k ON l.order_id = k.order_id
  WHERE l.product_id IS NOT NULL
),
per_user AS (SELECT user_id, count(DISTINCT order_id) AS user_prior_orders FROM lines GROUP BY user_id)
SELECT l.user_id, l.product_id, count(*) AS times_bought, min(order_number) AS first_order_number,
       max(order_number) AS last_order_number, max(u.user_prior_orders) AS user_prior_orders
FROM lines l JOIN per_user u ON l.user_id = u.user_id
GROUP BY l.user_id, l.product_id
