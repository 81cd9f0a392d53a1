WITH j AS (SELECT s.*, c.family FROM sales_detail s LEFT JOIN categories c ON s.category_id = c.category_id),
g AS (SELECT last_day(trans_date) AS month_end, family, CAST(count(*) FILTER (WHERE net_units < 0) AS BIGINT) AS return_rows,
  CAST(coalesce(sum(net_sales) FILTER (WHERE net_units < 0), 0) AS DECIMAL(38,2)) AS returned,
  CAST(coalesce(sum(net_sales) FILTER (WHERE net_units > 0), 0) AS DECIMAL(38,2)) AS sold FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN sold = 0 THEN NULL ELSE -CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS return_share FROM g
