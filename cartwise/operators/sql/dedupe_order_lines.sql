SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior
UNION
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train
