WITH dim AS (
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
    SELECT product_id, product_name, aisle_id, aisle, department_id, department,
           count(*) AS total_orders, count(*) FILTER (WHERE reordered = 1) AS total_reorders
    FROM joined WHERE source_label = 'prior'
    GROUP BY product_id, product_name, aisle_id, aisle, department_id, department
  )
  SELECT *, CAST((2000 * total_reorders + total_orders) // (2 * total_orders) AS DOUBLE) / 1000 AS reorder_rate
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY reorder_rate DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, total_orders, reorder_rate
FROM dim WHERE total_orders >= 100
ORDER BY reorder_rate DESC, product_id LIMIT 10
