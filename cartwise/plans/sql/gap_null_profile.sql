WITH g AS (
  SELECT order_number, count(*) FILTER (WHERE days_since_prior_order IS NULL) AS null_count,
         count(*) AS total_orders
  FROM user_orders WHERE order_number IS NOT NULL GROUP BY order_number ORDER BY order_number LIMIT 10
)
SELECT order_number, null_count, total_orders,
       CAST((2000 * null_count + total_orders) // (2 * total_orders) AS DOUBLE) / 10 AS null_pct
FROM g
