SELECT product_id, aisle_id, department_id, product_name FROM products
