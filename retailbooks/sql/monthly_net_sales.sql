WITH m AS (SELECT date_trunc('month', trans_date)::DATE AS month, sum(net_sales) AS ns, count(*) AS n FROM sales_detail GROUP BY 1),
months AS (SELECT d::DATE AS month FROM (SELECT min(month) lo, max(month) hi FROM m), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT months.month, CAST(coalesce(ns, 0) AS DECIMAL(38,2)) AS net_sales, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM months LEFT JOIN m USING (month)
