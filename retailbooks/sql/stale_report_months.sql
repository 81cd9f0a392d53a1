WITH since AS (SELECT CAST(date_trunc('month', max(invoice_date)) AS TIMESTAMP) AS ts FROM invoice_headers),
inv AS (SELECT last_day(invoice_date) AS m FROM invoice_headers, since WHERE loaded_at > since.ts),
sd AS (SELECT last_day(trans_date) AS m FROM sales_detail, since WHERE loaded_at > since.ts),
r AS (
  SELECT 'plan_sales' AS report, m AS month_end FROM inv
  UNION ALL SELECT 'plan_sales', last_day(m + INTERVAL 12 MONTH) FROM inv
  UNION ALL SELECT 'gm_by_family', m FROM sd
  UNION ALL SELECT 'gm_by_family', last_day(m + INTERVAL 13 MONTH) FROM sd
)
SELECT report, month_end, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY 1, 2
