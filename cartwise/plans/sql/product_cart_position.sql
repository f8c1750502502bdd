WITH g AS (
  SELECT product_id, count(*) AS total_order_lines, count(*) FILTER (WHERE add_to_cart_order = 1) AS first_in_cart,
         CAST(sum(add_to_cart_order) AS BIGINT) AS pos_sum, count(add_to_cart_order) AS pos_n
  FROM order_products_prior WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, total_order_lines, first_in_cart,
       CASE WHEN pos_n > 0 THEN CAST((200 * pos_sum + pos_n) // (2 * pos_n) AS DOUBLE) / 100 END AS avg_cart_position
FROM g
