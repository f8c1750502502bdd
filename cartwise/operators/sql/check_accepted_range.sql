SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
WHERE reordered IS NOT NULL AND (reordered < 0 OR reordered > 1)
