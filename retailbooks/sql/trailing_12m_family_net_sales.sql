WITH j AS (SELECT s.trans_date, s.net_sales, c.family FROM sales_detail s LEFT JOIN categories c ON s.category_id = c.category_id),
m AS (SELECT family, date_trunc('month', trans_date)::DATE AS month, sum(net_sales) AS ns FROM j GROUP BY 1, 2),
bounds AS (SELECT min(date_trunc('month', trans_date))::DATE AS lo, max(date_trunc('month', trans_date))::DATE AS hi FROM sales_detail),
months AS (SELECT d::DATE AS month FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
fams AS (SELECT DISTINCT family FROM m),
grid AS (SELECT fams.family, months.month FROM fams CROSS JOIN months)
SELECT grid.family, grid.month,
  CAST(coalesce((SELECT sum(ns) FROM m WHERE m.family IS NOT DISTINCT FROM grid.family AND m.month = grid.month), 0) AS DECIMAL(38,2)) AS net_sales,
  CAST(coalesce((SELECT sum(ns) FROM m WHERE m.family IS NOT DISTINCT FROM grid.family AND m.month > grid.month - INTERVAL 12 MONTH
                 AND m.month <= grid.month), 0) AS DECIMAL(38,2)) AS t12m_net_sales
FROM grid
