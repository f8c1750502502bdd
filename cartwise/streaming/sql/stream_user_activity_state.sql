SELECT user_id, count(DISTINCT order_id) AS orders, min(placed_at) AS first_placed_at, max(placed_at) AS last_placed_at
FROM order_feed GROUP BY user_id
