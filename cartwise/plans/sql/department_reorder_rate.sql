WITH g AS (
  SELECT d.department, count(*) AS total_order_lines, count(*) FILTER (WHERE l.reordered = 1) AS reorders
  FROM order_products_prior l
  JOIN products p ON l.product_id = p.product_id
  JOIN departments d ON p.department_id = d.department_id
  GROUP BY d.department
)
SELECT *, CAST((2000 * reorders + total_order_lines) // (2 * total_order_lines) AS DOUBLE) / 1000 AS reorder_rate FROM g
