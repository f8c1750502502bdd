WITH o AS (
  SELECT DISTINCT order_id, user_id, placed_at,
         DATE '1970-01-01' + CAST(((epoch_us(placed_at) // 86400000000 + 3) // 7) * 7 - 3 AS INTEGER) AS week
  FROM order_feed
), c AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
last AS (SELECT max(week) AS w FROM o),
grid AS (
  SELECT s.cohort_week, s.cohort_size, CAST(g.k AS INTEGER) AS weeks_since_first
  FROM sizes s, last, LATERAL range(0, (last.w - s.cohort_week) // 7 + 1) g(k)
),
act AS (
  SELECT c.cohort_week, CAST((o.week - c.cohort_week) // 7 AS INTEGER) AS weeks_since_first,
         count(DISTINCT o.user_id) AS active_users, count(*) AS order_count
  FROM o JOIN c ON o.user_id = c.user_id GROUP BY ALL
)
SELECT g.cohort_week, g.weeks_since_first, g.cohort_size,
       coalesce(a.active_users, 0) AS active_users, coalesce(a.order_count, 0) AS order_count
FROM grid g LEFT JOIN act a ON g.cohort_week = a.cohort_week AND g.weeks_since_first = a.weeks_since_first
