WITH fct_orders_m AS (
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
), r AS (
  SELECT 27 AS ordinal, 'fct_orders' AS model, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND order_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 28 AS ordinal, 'fct_orders' AS model, 'user_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND user_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 29 AS ordinal, 'fct_orders' AS model, 'eval_set' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND eval_set IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 30 AS ordinal, 'fct_orders' AS model, 'order_number' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND order_number IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 31 AS ordinal, 'fct_orders' AS model, 'order_dow' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND order_dow IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 32 AS ordinal, 'fct_orders' AS model, 'order_hour_of_day' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND order_hour_of_day IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 33 AS ordinal, 'fct_orders' AS model, 'days_since_prior_order' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE coalesce(order_number > 1, false) AND days_since_prior_order IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 34 AS ordinal, 'fct_orders' AS model, 'is_days_since_prior_capped' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE true AND is_days_since_prior_capped IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 35 AS ordinal, 'fct_orders' AS model, 'order_size' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE coalesce(eval_set <> 'test', false) AND order_size IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 36 AS ordinal, 'fct_orders' AS model, 'reordered_items' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE coalesce(eval_set <> 'test', false) AND reordered_items IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 37 AS ordinal, 'fct_orders' AS model, 'reorder_ratio' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE coalesce(eval_set <> 'test', false) AND reorder_ratio IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 38 AS ordinal, 'fct_orders' AS model, 'order_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id FROM fct_orders_m WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 39 AS ordinal, 'fct_orders' AS model, 'eval_set' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT eval_set) FROM fct_orders_m WHERE eval_set IS NOT NULL AND eval_set NOT IN ('prior', 'train', 'test')) AS BIGINT) AS failures
  UNION ALL
  SELECT 40 AS ordinal, 'fct_orders' AS model, 'reorder_ratio' AS column_name, 'accepted_range' AS check_name, CAST((SELECT count(*) FROM fct_orders_m WHERE coalesce(eval_set <> 'test', false) AND reorder_ratio IS NOT NULL AND (reorder_ratio < 0 OR reorder_ratio > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 41 AS ordinal, 'dim_products' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND product_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 42 AS ordinal, 'dim_products' AS model, 'product_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND product_name IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 43 AS ordinal, 'dim_products' AS model, 'aisle_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND aisle_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 44 AS ordinal, 'dim_products' AS model, 'aisle' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND aisle IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 45 AS ordinal, 'dim_products' AS model, 'department_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND department_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 46 AS ordinal, 'dim_products' AS model, 'department' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND department IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 47 AS ordinal, 'dim_products' AS model, 'total_orders' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND total_orders IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 48 AS ordinal, 'dim_products' AS model, 'total_reorders' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND total_reorders IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 49 AS ordinal, 'dim_products' AS model, 'reorder_rate' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND reorder_rate IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 50 AS ordinal, 'dim_products' AS model, 'product_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT product_id FROM dim_products_m WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 51 AS ordinal, 'dim_products' AS model, 'reorder_rate' AS column_name, 'accepted_range' AS check_name, CAST((SELECT count(*) FROM dim_products_m WHERE true AND reorder_rate IS NOT NULL AND (reorder_rate < 0 OR reorder_rate > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 52 AS ordinal, 'dim_users' AS model, 'user_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND user_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 53 AS ordinal, 'dim_users' AS model, 'total_prior_orders' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND total_prior_orders IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 54 AS ordinal, 'dim_users' AS model, 'max_order_number' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND max_order_number IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 55 AS ordinal, 'dim_users' AS model, 'avg_order_size' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND avg_order_size IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 56 AS ordinal, 'dim_users' AS model, 'avg_reorder_ratio' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND avg_reorder_ratio IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 57 AS ordinal, 'dim_users' AS model, 'has_capped_order' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND has_capped_order IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 58 AS ordinal, 'dim_users' AS model, 'is_train_user' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND is_train_user IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 59 AS ordinal, 'dim_users' AS model, 'user_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT user_id FROM dim_users_m WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 60 AS ordinal, 'dim_users' AS model, 'avg_reorder_ratio' AS column_name, 'accepted_range' AS check_name, CAST((SELECT count(*) FROM dim_users_m WHERE true AND avg_reorder_ratio IS NOT NULL AND (avg_reorder_ratio < 0 OR avg_reorder_ratio > 1)) AS BIGINT) AS failures
)
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM r ORDER BY ordinal
