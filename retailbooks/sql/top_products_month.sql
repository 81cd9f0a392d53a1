WITH g AS (SELECT last_day(trans_date) AS month_end, product_id, sum(net_sales) AS ns, count(*) AS rows
  FROM sales_detail GROUP BY 1, 2 HAVING sum(net_sales) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY ns DESC, product_id ASC) AS rank FROM g)
SELECT month_end, CAST(rank AS INTEGER) AS rank, product_id, CAST(ns AS DECIMAL(38,2)) AS net_sales, CAST(rows AS BIGINT) AS rows
FROM r WHERE rank <= 10
