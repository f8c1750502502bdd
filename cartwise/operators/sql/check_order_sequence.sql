WITH u AS (
  SELECT user_id, min(order_number) AS lo, max(order_number) AS hi, count(DISTINCT order_number) AS nd,
         count(*) FILTER (WHERE order_number = 1 AND days_since_prior_order IS NOT NULL) AS first_gap,
         count(*) FILTER (WHERE order_number > 1 AND days_since_prior_order IS NULL) AS later_gap
  FROM user_orders GROUP BY user_id
), f AS (
  SELECT o.user_id, count(*) FILTER (WHERE
      (o.order_number < u.hi AND (o.eval_set IS NULL OR o.eval_set <> 'prior'))
   OR (o.order_number = u.hi AND (o.eval_set IS NULL OR o.eval_set NOT IN ('train', 'test')))) AS final_set
  FROM user_orders o JOIN u ON o.user_id = u.user_id GROUP BY o.user_id
)
SELECT user_id, 'numbering' AS rule, CAST(0 AS BIGINT) AS n_rows FROM u WHERE hi IS NOT NULL AND (lo <> 1 OR nd <> hi)
UNION ALL SELECT user_id, 'first_gap', first_gap FROM u WHERE first_gap > 0
UNION ALL SELECT user_id, 'later_gap', later_gap FROM u WHERE later_gap > 0
UNION ALL SELECT user_id, 'final_set', final_set FROM f WHERE final_set > 0
