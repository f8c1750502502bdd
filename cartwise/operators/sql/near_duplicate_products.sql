-- Product pairs whose names share at least 70% of their three-character pieces.
-- Names are tidied here for white space only; Unicode composition is left as it is.
WITH tidy AS (
  SELECT product_id, any_value(nullif(trim(regexp_replace(product_name, '\s+', ' ', 'g')), '')) AS product_name
  FROM products GROUP BY product_id
), pieces AS (
  SELECT product_id, product_name, lower(product_name) AS name_key,
         list_distinct(list_transform(range(1, greatest(length(product_name) - 2, 1) + 1), lambda i: substr(lower(product_name), i, 3))) AS p
  FROM tidy WHERE product_name IS NOT NULL
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b,
         len(list_intersect(a.p, b.p)) AS both_n, len(a.p) + len(b.p) AS n
  FROM pieces a JOIN pieces b ON a.product_id < b.product_id
)
SELECT product_a, product_b, name_a, name_b, both_n / (n - both_n) AS similarity
FROM pairs WHERE 10 * both_n >= 7 * (n - both_n)
