SELECT event_id, order_id, placed_at, received_at,
       CAST((epoch_us(received_at) - epoch_us(placed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM order_feed WHERE epoch_us(received_at) - epoch_us(placed_at) > CAST(172800000000 AS BIGINT)
