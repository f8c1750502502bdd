WITH d AS (SELECT DISTINCT * FROM user_orders),
g AS (
  SELECT user_id, count(DISTINCT order_id) AS orders,
         count(*) FILTER (WHERE days_since_prior_order < 30) AS exact_gaps,
         count(*) FILTER (WHERE days_since_prior_order = 30) AS capped_gaps,
         CAST(sum(CAST(days_since_prior_order AS BIGINT)) FILTER (WHERE days_since_prior_order < 30) AS BIGINT) AS g_sum,
         count(*) FILTER (WHERE days_since_prior_order < 30) AS g_n
  FROM d GROUP BY user_id
)
SELECT user_id, orders, exact_gaps, capped_gaps,
       CASE WHEN g_n > 0 THEN CAST((20 * g_sum + g_n) // (2 * g_n) AS DOUBLE) / 10 END AS mean_exact_gap
FROM g
