WITH joined AS (
  WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train
  )
  SELECT l.order_id, l.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
         l.add_to_cart_order, l.reordered, l.source_label
  FROM lines l
  JOIN products p ON l.product_id = p.product_id
  JOIN aisles a ON p.aisle_id = a.aisle_id
  JOIN departments d ON p.department_id = d.department_id
), g AS (
  SELECT aisle_id, aisle, count(*) AS total_order_lines, count(*) FILTER (WHERE reordered = 1) AS reorders
  FROM joined WHERE source_label = 'prior' GROUP BY aisle_id, aisle
)
SELECT *, CAST((2000 * reorders + total_order_lines) // (2 * total_order_lines) AS DOUBLE) / 1000 AS reorder_rate FROM g
