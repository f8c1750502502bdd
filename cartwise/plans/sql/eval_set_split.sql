SELECT eval_set, count(*) AS order_count, count(DISTINCT user_id) AS user_count,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN CAST((20 * count(*) + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id)) AS DOUBLE) / 10 END AS orders_per_user
FROM user_orders GROUP BY eval_set
