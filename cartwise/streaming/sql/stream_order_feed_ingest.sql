SELECT event_id, order_id, user_id, placed_at, received_at, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn FROM order_feed
) WHERE rn = 1
