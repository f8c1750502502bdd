WITH items AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM order_products_prior),
single AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) * 1000 >= (SELECT n FROM n)
)
SELECT p.product_a, p.product_b, p.pair_orders, p.pair_orders / n.n AS support,
       (p.pair_orders / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs p, n, single sa, single sb
WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b
