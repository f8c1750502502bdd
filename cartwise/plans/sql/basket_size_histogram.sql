WITH fct AS (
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
  ), baskets AS (
    SELECT order_id, count(product_id) AS order_size,
           count(*) FILTER (WHERE reordered = 1) AS reordered_items
    FROM joined GROUP BY order_id
  )
  SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
         o.days_since_prior_order,
         coalesce(o.days_since_prior_order = 30, false) AS is_days_since_prior_capped,
         b.order_size, b.reordered_items,
         CAST((2000 * b.reordered_items + b.order_size) // (2 * b.order_size) AS DOUBLE) / 1000 AS reorder_ratio
  FROM user_orders o LEFT JOIN baskets b ON o.order_id = b.order_id
)
SELECT order_size, count(DISTINCT order_id) AS order_count FROM fct WHERE order_size IS NOT NULL GROUP BY order_size
