SELECT DISTINCT product_id, product_name, aisle_id, department_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_products_prior WHERE product_id IS NOT NULL
                         UNION SELECT product_id FROM order_products_train WHERE product_id IS NOT NULL)
