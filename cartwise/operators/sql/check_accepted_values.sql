SELECT eval_set, count(*) AS n_rows FROM user_orders
WHERE eval_set IS NOT NULL AND eval_set NOT IN ('prior', 'train', 'test') GROUP BY eval_set
