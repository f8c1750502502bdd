WITH h AS (
  WITH o AS (
    SELECT order_id, arg_min(user_id, (placed_at, user_id)) AS user_id, min(placed_at) AS placed_at
    FROM (SELECT DISTINCT order_id, user_id, placed_at FROM order_feed) GROUP BY order_id
  ), s AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY placed_at, order_id) AS order_number,
           lag(placed_at) OVER (PARTITION BY user_id ORDER BY placed_at, order_id) AS prev
    FROM o
  )
  SELECT order_id, user_id, CAST(order_number AS BIGINT) AS order_number,
         CAST((epoch_us(placed_at) // 86400000000 + 4) % 7 AS BIGINT) AS order_dow,
         CAST((epoch_us(placed_at) % 86400000000) // 3600000000 AS BIGINT) AS order_hour_of_day,
         CASE WHEN prev IS NOT NULL
              THEN CAST(least((epoch_us(placed_at) - epoch_us(prev)) // 86400000000, 30) AS DOUBLE) END AS days_since_prior_order
  FROM s
), l AS (
  SELECT x.order_id, x.product_id, min(x.add_to_cart_order) AS add_to_cart_order, h.user_id, h.order_number
  FROM (SELECT order_id, product_id, add_to_cart_order FROM order_products_prior
        UNION ALL SELECT order_id, product_id, add_to_cart_order FROM order_products_train) x
  JOIN h ON x.order_id = h.order_id
  WHERE x.product_id IS NOT NULL
  GROUP BY x.order_id, x.product_id, h.user_id, h.order_number
), f AS (SELECT user_id, product_id, min(order_number) AS first_number FROM l GROUP BY ALL)
SELECT l.order_id, l.product_id, l.add_to_cart_order,
       CAST(CASE WHEN l.order_number > f.first_number THEN 1 ELSE 0 END AS BIGINT) AS reordered
FROM l JOIN f ON l.user_id = f.user_id AND l.product_id = f.product_id
