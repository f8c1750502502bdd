WITH e AS (
  SELECT order_id, make_timestamp(epoch_us(placed_at) - epoch_us(placed_at) % 3600000000) AS window_start
  FROM order_feed WHERE epoch_us(received_at) - epoch_us(placed_at) <= CAST(172800000000 AS BIGINT)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT order_id) AS order_count
FROM e GROUP BY window_start
