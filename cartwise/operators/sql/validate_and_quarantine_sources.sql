SELECT 'user_orders' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL OR order_dow IS NULL OR order_hour_of_day IS NULL OR (days_since_prior_order IS NULL AND NOT coalesce(order_number = 1, false)) THEN 'null' WHEN coalesce(eval_set NOT IN ('prior', 'train', 'test'), false) THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order, count(*) AS copies FROM user_orders GROUP BY ALL) v
  LEFT JOIN (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM user_orders) GROUP BY ALL) k USING (order_id)
)
UNION ALL
SELECT 'products' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN product_id IS NULL OR product_name IS NULL OR aisle_id IS NULL OR department_id IS NULL THEN 'null' WHEN false THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT product_id, product_name, aisle_id, department_id, count(*) AS copies FROM products GROUP BY ALL) v
  LEFT JOIN (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM products) GROUP BY ALL) k USING (product_id)
)
UNION ALL
SELECT 'order_products_prior' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL OR reordered IS NULL THEN 'null' WHEN coalesce(reordered NOT IN (0, 1), false) THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS copies FROM order_products_prior GROUP BY ALL) v
  LEFT JOIN (SELECT order_id, product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_products_prior) GROUP BY ALL) k USING (order_id, product_id)
)
UNION ALL
SELECT 'order_products_train' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL OR reordered IS NULL THEN 'null' WHEN coalesce(reordered NOT IN (0, 1), false) THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS copies FROM order_products_train GROUP BY ALL) v
  LEFT JOIN (SELECT order_id, product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_products_train) GROUP BY ALL) k USING (order_id, product_id)
)
UNION ALL
SELECT 'aisles' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN aisle_id IS NULL OR aisle IS NULL THEN 'null' WHEN false THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT aisle_id, aisle, count(*) AS copies FROM aisles GROUP BY ALL) v
  LEFT JOIN (SELECT aisle_id, count(*) AS n FROM (SELECT DISTINCT * FROM aisles) GROUP BY ALL) k USING (aisle_id)
)
UNION ALL
SELECT 'departments' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE reason IS NOT NULL), 0) + coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS quarantined_rows
FROM (
  SELECT v.copies, CASE WHEN department_id IS NULL OR department IS NULL THEN 'null' WHEN false THEN 'bad_value' WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM (SELECT department_id, department, count(*) AS copies FROM departments GROUP BY ALL) v
  LEFT JOIN (SELECT department_id, count(*) AS n FROM (SELECT DISTINCT * FROM departments) GROUP BY ALL) k USING (department_id)
)
