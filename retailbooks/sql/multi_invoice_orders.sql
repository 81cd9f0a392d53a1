SELECT order_id, CAST(count(DISTINCT invoice_date) AS BIGINT) AS days, CAST(count(DISTINCT source_id) AS BIGINT) AS sources,
  CAST(count(*) AS BIGINT) AS rows, CAST(sum(tot_invc_amt) AS DECIMAL(38,2)) AS amount, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM invoice_headers WHERE trans_code_id = '0' GROUP BY order_id
HAVING count(DISTINCT invoice_date) > 1 OR count(DISTINCT source_id) > 1
