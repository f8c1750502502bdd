SELECT product_id, count(*) AS n_rows FROM order_products_prior
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
