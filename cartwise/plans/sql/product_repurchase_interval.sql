WITH triples AS (SELECT DISTINCT order_id, user_id, order_number FROM user_orders),
known AS (SELECT * FROM triples WHERE order_id IN (SELECT order_id FROM triples GROUP BY order_id HAVING count(*) = 1)),
lines AS (
  SELECT DISTINCT k.user_id, l.product_id, l.order_id, k.order_number
  FROM order_products_prior l JOIN known k ON l.order_id = k.order_id
  WHERE l.product_id IS NOT NULL
),
numbered AS (
  SELECT product_id, user_id, order_number,
         order_number - lag(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS gap
  FROM lines
),
per_product AS (
  SELECT product_id, count(DISTINCT user_id) AS buyers,
         count(gap) AS repurchases, sum(gap) AS gap_total
  FROM numbered GROUP BY product_id
),
repeaters AS (
  SELECT product_id, count(*) AS repeat_buyers
  FROM (SELECT product_id, user_id FROM lines GROUP BY product_id, user_id HAVING count(*) >= 2) r
  GROUP BY product_id
)
SELECT p.product_id, p.buyers, coalesce(r.repeat_buyers, 0) AS repeat_buyers,
       CAST((2000 * coalesce(r.repeat_buyers, 0) + p.buyers) // (2 * p.buyers) AS DOUBLE) / 1000 AS repeat_buyer_share,
       p.repurchases,
       CASE WHEN p.repurchases > 0
            THEN CAST((200 * CAST(p.gap_total AS BIGINT) + p.repurchases) // (2 * p.repurchases) AS DOUBLE) / 100 END
         AS mean_orders_between_purchases
FROM per_product p LEFT JOIN repeaters r ON p.product_id = r.product_id
