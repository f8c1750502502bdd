WITH joined AS (
  WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_label FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train
  )
  SELECT l.order_id, l.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
         l.add_to_cart_order, l.reordered, l.source_label
  FROM lines l
  JOIN products p ON l.product_id = p.product_id
  JOIN aisles a ON p.aisle_id = a.aisle_id
  JOIN departments d ON p.department_id = d.department_id
), lines AS (
  SELECT order_id, product_id, 'prior' AS source_label FROM order_products_prior
  UNION ALL SELECT order_id, product_id, 'train' FROM order_products_train
), b AS (SELECT order_id, product_id, source_label, count(*) AS n FROM lines GROUP BY ALL),
a AS (SELECT order_id, product_id, source_label, count(*) AS n FROM joined GROUP BY ALL)
SELECT coalesce(b.order_id, a.order_id) AS order_id, coalesce(b.product_id, a.product_id) AS product_id,
       coalesce(b.source_label, a.source_label) AS source_label,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM b FULL OUTER JOIN a
  ON b.order_id IS NOT DISTINCT FROM a.order_id AND b.product_id IS NOT DISTINCT FROM a.product_id
 AND b.source_label IS NOT DISTINCT FROM a.source_label
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
