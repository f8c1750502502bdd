SELECT product_id, product_name, aisle_id, department_id FROM products WHERE product_name IS NULL
