WITH a AS (SELECT last_day(invoice_date) AS month_end, sum(tot_invc_amt) FILTER (WHERE trans_code_id = '0') AS invoiced,
             count(*) FILTER (WHERE trans_code_id = '0') AS invoices FROM invoice_headers GROUP BY 1),
b AS (SELECT last_day(trans_date) AS month_end, sum(net_sales) AS item_net_sales, count(*) AS item_rows FROM sales_detail GROUP BY 1),
bounds AS (SELECT min(month_end) AS lo, max(month_end) AS hi FROM (SELECT month_end FROM a UNION ALL SELECT month_end FROM b)),
months AS (SELECT last_day(d::DATE) AS month_end FROM bounds, range(date_trunc('month', lo), hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT months.month_end, CAST(coalesce(invoiced, 0) AS DECIMAL(38,2)) AS invoiced,
  CAST(coalesce(item_net_sales, 0) AS DECIMAL(38,2)) AS item_net_sales,
  CAST(coalesce(invoiced, 0) - coalesce(item_net_sales, 0) AS DECIMAL(38,2)) AS difference,
  CAST(coalesce(invoices, 0) AS BIGINT) AS invoices, CAST(coalesce(item_rows, 0) AS BIGINT) AS item_rows
FROM months LEFT JOIN a USING (month_end) LEFT JOIN b USING (month_end)
