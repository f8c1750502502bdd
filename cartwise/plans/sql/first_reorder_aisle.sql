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
), triples AS (SELECT DISTINCT order_id, user_id, order_number FROM user_orders),
known AS (SELECT * FROM triples WHERE order_id IN (SELECT order_id FROM triples GROUP BY order_id HAVING count(*) = 1)),
ranked AS (
  SELECT k.user_id, j.aisle_id, j.aisle,
         row_number() OVER (PARTITION BY k.user_id ORDER BY k.order_number, j.add_to_cart_order NULLS LAST, j.product_id) AS rn
  FROM joined j JOIN known k ON j.order_id = k.order_id
  WHERE j.source_label = 'prior' AND j.reordered = 1
)
SELECT aisle_id, aisle, count(*) AS user_count FROM ranked WHERE rn = 1 GROUP BY aisle_id, aisle
