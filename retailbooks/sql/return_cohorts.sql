WITH items AS (
  SELECT order_id, order_item_id, date_trunc('month', min(trans_date))::DATE AS sale_month, sum(net_sales) AS sold
  FROM sales_detail WHERE net_units > 0 GROUP BY 1, 2
),
back AS (
  SELECT i.sale_month, greatest(0, date_diff('month', i.sale_month, s.trans_date)) AS age, -s.net_sales AS returned
  FROM sales_detail s LEFT JOIN items i ON s.order_id = i.order_id AND s.order_item_id = i.order_item_id
  WHERE s.net_units < 0
),
cohorts AS (SELECT sale_month, coalesce(sum(sold), 0) AS sold FROM items GROUP BY 1),
grid AS (
  SELECT c.*, CAST(a AS INTEGER) AS age
  FROM cohorts c, range(0, date_diff('month', sale_month, (SELECT max(trans_date) FROM sales_detail)) + 1) t(a)
)
SELECT sale_month, age, CAST(sold AS DECIMAL(38,2)) AS sold,
  CAST(coalesce((SELECT sum(returned) FROM back b WHERE b.sale_month = g.sale_month AND b.age = g.age), 0) AS DECIMAL(38,2)) AS returned,
  CAST(coalesce((SELECT sum(returned) FROM back b WHERE b.sale_month = g.sale_month AND b.age <= g.age), 0) AS DOUBLE)
    / nullif(CAST(sold AS DOUBLE), 0) AS returned_share
FROM grid g
UNION ALL
SELECT NULL, NULL, 0, CAST(coalesce(sum(returned), 0) AS DECIMAL(38,2)), NULL FROM back WHERE sale_month IS NULL HAVING count(*) > 0
