SELECT order_id, product_id, count(*) AS n_rows FROM order_products_prior
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 1
