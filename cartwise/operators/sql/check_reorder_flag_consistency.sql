WITH triples AS (SELECT DISTINCT order_id, user_id, order_number FROM user_orders),
known AS (SELECT * FROM triples WHERE order_id IN (SELECT order_id FROM triples GROUP BY order_id HAVING count(*) = 1)),
lines AS (
  SELECT l.order_id, l.product_id, l.reordered, l.source_label, k.user_id, k.order_number FROM (
    SELECT order_id, product_id, reordered, 'prior' AS source_label FROM order_products_prior
    UNION ALL SELECT order_id, product_id, reordered, 'train' FROM order_products_train) l
  JOIN known k ON l.order_id = k.order_id
),
firsts AS (SELECT user_id, product_id, min(order_number) AS first_number FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT l.*, CAST(CASE WHEN l.order_number > f.first_number THEN 1 ELSE 0 END AS BIGINT) AS expected_reordered
  FROM lines l LEFT JOIN firsts f ON l.user_id = f.user_id AND l.product_id = f.product_id
)
SELECT order_id, product_id, source_label, reordered, expected_reordered FROM scored
WHERE reordered IS NULL OR reordered <> expected_reordered
