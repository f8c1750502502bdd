WITH r AS (
  SELECT 0 AS ordinal, 'stg_orders' AS model, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND order_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 1 AS ordinal, 'stg_orders' AS model, 'user_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND user_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 2 AS ordinal, 'stg_orders' AS model, 'eval_set' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND eval_set IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 3 AS ordinal, 'stg_orders' AS model, 'order_number' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND order_number IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 4 AS ordinal, 'stg_orders' AS model, 'order_dow' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND order_dow IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 5 AS ordinal, 'stg_orders' AS model, 'order_hour_of_day' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE true AND order_hour_of_day IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 6 AS ordinal, 'stg_orders' AS model, 'days_since_prior_order' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM user_orders WHERE coalesce(order_number > 1, false) AND days_since_prior_order IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 7 AS ordinal, 'stg_orders' AS model, 'order_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id FROM user_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 8 AS ordinal, 'stg_orders' AS model, 'eval_set' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT eval_set) FROM user_orders WHERE eval_set IS NOT NULL AND eval_set NOT IN ('prior', 'train', 'test')) AS BIGINT) AS failures
  UNION ALL
  SELECT 9 AS ordinal, 'stg_products' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM products WHERE true AND product_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 10 AS ordinal, 'stg_products' AS model, 'aisle_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM products WHERE true AND aisle_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 11 AS ordinal, 'stg_products' AS model, 'department_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM products WHERE true AND department_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 12 AS ordinal, 'stg_products' AS model, 'product_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM products WHERE true AND product_name IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 13 AS ordinal, 'stg_products' AS model, 'product_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 14 AS ordinal, 'stg_order_products' AS model, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE true AND order_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 15 AS ordinal, 'stg_order_products' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE true AND product_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 16 AS ordinal, 'stg_order_products' AS model, 'add_to_cart_order' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE true AND add_to_cart_order IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 17 AS ordinal, 'stg_order_products' AS model, 'reordered' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE true AND reordered IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 18 AS ordinal, 'stg_order_products' AS model, 'source_label' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE true AND source_label IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 19 AS ordinal, 'stg_order_products' AS model, 'reordered' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT reordered) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 20 AS ordinal, 'stg_order_products' AS model, 'source_label' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT source_label) FROM (SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train) WHERE source_label IS NOT NULL AND source_label NOT IN ('prior', 'train')) AS BIGINT) AS failures
  UNION ALL
  SELECT 21 AS ordinal, 'stg_aisles' AS model, 'aisle_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM aisles WHERE true AND aisle_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 22 AS ordinal, 'stg_aisles' AS model, 'aisle' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM aisles WHERE true AND aisle IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 23 AS ordinal, 'stg_aisles' AS model, 'aisle_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT aisle_id FROM aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 24 AS ordinal, 'stg_departments' AS model, 'department_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM departments WHERE true AND department_id IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 25 AS ordinal, 'stg_departments' AS model, 'department' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM departments WHERE true AND department IS NULL) AS BIGINT) AS failures
  UNION ALL
  SELECT 26 AS ordinal, 'stg_departments' AS model, 'department_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT department_id FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1)) AS BIGINT) AS failures
)
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM r ORDER BY ordinal
