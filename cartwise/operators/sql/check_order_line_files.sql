-- Orders whose lines are not in the file that their evaluation set calls for, or are in both.
WITH lines AS (
  SELECT order_id, count(*) FILTER (f = 'p') AS prior_lines, count(*) FILTER (f = 't') AS train_lines
  FROM (SELECT order_id, 'p' AS f FROM order_products_prior UNION ALL SELECT order_id, 't' FROM order_products_train)
  GROUP BY order_id
), sets AS (
  SELECT order_id, coalesce(bool_or(eval_set = 'prior'), false) AS in_prior, coalesce(bool_or(eval_set = 'train'), false) AS in_train
  FROM user_orders GROUP BY order_id
), o AS (
  SELECT coalesce(l.order_id, s.order_id) AS order_id, s.order_id IS NOT NULL AS known, in_prior, in_train,
         coalesce(prior_lines, 0) AS prior_lines, coalesce(train_lines, 0) AS train_lines
  FROM lines l FULL JOIN sets s ON l.order_id = s.order_id
)
SELECT order_id, 'both_files' AS issue, prior_lines, train_lines FROM o WHERE prior_lines > 0 AND train_lines > 0
UNION ALL SELECT order_id, 'unknown_order', prior_lines, train_lines FROM o WHERE NOT known
UNION ALL SELECT order_id, 'wrong_file', prior_lines, train_lines FROM o
  WHERE known AND (prior_lines > 0 AND NOT in_prior OR train_lines > 0 AND NOT in_train)
UNION ALL SELECT order_id, 'no_lines', prior_lines, train_lines FROM o
  WHERE known AND (in_prior OR in_train) AND prior_lines + train_lines = 0
