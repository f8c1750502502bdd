SELECT 'orders' AS table_name, count(*) AS row_count FROM user_orders
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*) FROM order_products_train
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
