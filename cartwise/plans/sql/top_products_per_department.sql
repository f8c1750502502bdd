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
  SELECT department_id, product_id, count(*) AS line_count, min(product_name) AS product_name, min(department) AS department
  FROM joined WHERE source_label = 'prior' GROUP BY department_id, product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY line_count DESC, product_id) AS INTEGER) AS rank FROM g
)
SELECT department_id, rank, department, product_id, product_name, line_count FROM r WHERE rank <= 5
