WITH p AS (SELECT DISTINCT product_id, product_name, aisle_id, department_id FROM products),
t AS (SELECT product_id, nullif(regexp_replace(trim(nfc_normalize(product_name)), '\s+', ' ', 'g'), '') AS product_name,
             aisle_id, department_id FROM p)
SELECT product_id, product_name, lower(product_name) AS name_key, aisle_id, department_id FROM t
