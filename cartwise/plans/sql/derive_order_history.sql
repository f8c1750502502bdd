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
