WITH g AS (
  SELECT add_to_cart_order, count(*) AS total_order_lines, count(*) FILTER (WHERE reordered = 1) AS reorders
  FROM order_products_prior GROUP BY add_to_cart_order
)
SELECT *, CAST((2000 * reorders + total_order_lines) // (2 * total_order_lines) AS DOUBLE) / 1000 AS reorder_rate FROM g
