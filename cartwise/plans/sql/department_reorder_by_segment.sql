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
), dim AS (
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
), seg AS (
  SELECT user_id, CASE WHEN total_prior_orders BETWEEN 1 AND 3 THEN '1. New (1-3 orders)'
                 WHEN total_prior_orders BETWEEN 4 AND 9 THEN '2. Growing (4-9 orders)'
                 WHEN total_prior_orders BETWEEN 10 AND 19 THEN '3. Established (10-19 orders)'
                 WHEN total_prior_orders >= 20 THEN '4. Veteran (20+ orders)' END AS user_segment
  FROM dim WHERE total_prior_orders > 0
), owners AS (SELECT DISTINCT order_id, user_id FROM user_orders),
g AS (
  SELECT s.user_segment, j.department_id, j.department, count(*) AS total_order_lines,
         count(*) FILTER (WHERE j.reordered = 1) AS reorders
  FROM joined j JOIN owners o ON j.order_id = o.order_id JOIN seg s ON o.user_id = s.user_id
  WHERE j.source_label = 'prior' GROUP BY s.user_segment, j.department_id, j.department
)
SELECT *, CAST((2000 * reorders + total_order_lines) // (2 * total_order_lines) AS DOUBLE) / 1000 AS reorder_rate FROM g
