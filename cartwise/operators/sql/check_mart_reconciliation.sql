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
), fct_orders_m AS (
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
), dim_products_m AS (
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
), dim_users_m AS (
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
  ), g AS (
    SELECT user_id,
           count(*) FILTER (WHERE eval_set = 'prior') AS total_prior_orders,
           max(order_number) AS max_order_number,
           CAST(sum(order_size) FILTER (WHERE eval_set = 'prior') AS BIGINT) AS size_sum,
           count(order_size) FILTER (WHERE eval_set = 'prior') AS size_n,
           CAST(sum(CAST(round(reorder_ratio * 1000) AS BIGINT)) FILTER (WHERE eval_set = 'prior') AS BIGINT) AS ratio_sum,
           count(reorder_ratio) FILTER (WHERE eval_set = 'prior') AS ratio_n,
           max(CASE WHEN eval_set = 'prior' AND days_since_prior_order = 30 THEN 1 ELSE 0 END) AS has_capped_order,
           max(CASE WHEN eval_set = 'train' THEN 1 ELSE 0 END) = 1 AS is_train_user
    FROM fct GROUP BY user_id
  )
  SELECT user_id, total_prior_orders, max_order_number,
         CASE WHEN size_n > 0 THEN CAST((20 * size_sum + size_n) // (2 * size_n) AS DOUBLE) / 10 END AS avg_order_size,
         CASE WHEN ratio_n > 0 THEN CAST((2 * ratio_sum + ratio_n) // (2 * ratio_n) AS DOUBLE) / 1000 END AS avg_reorder_ratio,
         CAST(has_capped_order AS BIGINT) AS has_capped_order, is_train_user
  FROM g
), v AS (
  SELECT 'orders' AS check_name, (SELECT count(*) FROM fct_orders_m) AS l, (SELECT count(*) FROM user_orders) AS r
  UNION ALL SELECT 'order_lines', (SELECT coalesce(sum(order_size), 0) FROM fct_orders_m),
                   (SELECT count(*) FROM joined WHERE order_id IN (SELECT order_id FROM user_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'prior_lines', (SELECT coalesce(sum(total_orders), 0) FROM dim_products_m),
                   (SELECT count(*) FROM joined WHERE source_label = 'prior')
  UNION ALL SELECT 'users', (SELECT count(*) FROM dim_users_m), (SELECT count(DISTINCT user_id) FROM user_orders)
)
SELECT check_name, CAST(l AS BIGINT) AS left_value, CAST(r AS BIGINT) AS right_value, l = r AS passed FROM v
