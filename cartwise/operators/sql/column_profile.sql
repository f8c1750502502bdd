SELECT 'user_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'eval_set' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE eval_set IS NULL) AS null_count, count(DISTINCT eval_set) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'order_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_number IS NULL) AS null_count, count(DISTINCT order_number) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'order_dow' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_dow IS NULL) AS null_count, count(DISTINCT order_dow) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'order_hour_of_day' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_hour_of_day IS NULL) AS null_count, count(DISTINCT order_hour_of_day) AS distinct_count FROM user_orders
UNION ALL
SELECT 'user_orders' AS table_name, 'days_since_prior_order' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE days_since_prior_order IS NULL) AS null_count, count(DISTINCT days_since_prior_order) AS distinct_count FROM user_orders
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(DISTINCT product_name) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'aisle_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE aisle_id IS NULL) AS null_count, count(DISTINCT aisle_id) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department_id IS NULL) AS null_count, count(DISTINCT department_id) AS distinct_count FROM products
UNION ALL
SELECT 'order_products_prior' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE add_to_cart_order IS NULL) AS null_count, count(DISTINCT add_to_cart_order) AS distinct_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'reordered' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reordered IS NULL) AS null_count, count(DISTINCT reordered) AS distinct_count FROM order_products_prior
UNION ALL
SELECT 'order_products_train' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE add_to_cart_order IS NULL) AS null_count, count(DISTINCT add_to_cart_order) AS distinct_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'reordered' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reordered IS NULL) AS null_count, count(DISTINCT reordered) AS distinct_count FROM order_products_train
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE aisle_id IS NULL) AS null_count, count(DISTINCT aisle_id) AS distinct_count FROM aisles
UNION ALL
SELECT 'aisles' AS table_name, 'aisle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE aisle IS NULL) AS null_count, count(DISTINCT aisle) AS distinct_count FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department_id IS NULL) AS null_count, count(DISTINCT department_id) AS distinct_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department IS NULL) AS null_count, count(DISTINCT department) AS distinct_count FROM departments
