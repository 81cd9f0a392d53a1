WITH months AS (SELECT DISTINCT last_day(invoice_date) AS month_end FROM invoice_headers),
newest AS (SELECT last_day(max(loaded_at)::DATE) AS k FROM invoice_headers),
grid AS (
  SELECT month_end, last_day(d::DATE) AS known_at
  FROM months, newest, range(date_trunc('month', month_end), k + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
),
known AS (
  SELECT g.month_end, g.known_at, i.order_id, i.source_id, i.invoice_date, i.trans_code_id, i.tot_invc_amt
  FROM grid g JOIN invoice_headers i ON last_day(i.invoice_date) = g.month_end AND i.loaded_at::DATE <= g.known_at
  QUALIFY row_number() OVER (PARTITION BY g.known_at, i.order_id, i.source_id, i.invoice_date
    ORDER BY i.loaded_at DESC, i.tot_invc_amt DESC, i.trans_code_id) = 1
),
valued AS (SELECT *, CASE WHEN trans_code_id = '0' THEN tot_invc_amt ELSE 0 END AS amount FROM known),
beside AS (
  SELECT a.*, b.amount AS before
  FROM valued a LEFT JOIN valued b ON a.order_id = b.order_id AND a.source_id = b.source_id AND a.invoice_date = b.invoice_date
    AND b.known_at = last_day((date_trunc('month', a.known_at) - INTERVAL 1 DAY)::DATE)
)
SELECT g.month_end, g.known_at, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
  count(CASE WHEN trans_code_id = '0' THEN 1 END) AS invoices,
  CAST(coalesce(sum(CASE WHEN before IS NULL THEN amount END), 0) AS DECIMAL(38,2)) AS late,
  CAST(coalesce(sum(amount - before), 0) AS DECIMAL(38,2)) AS restated
FROM grid g LEFT JOIN beside b ON g.month_end = b.month_end AND g.known_at = b.known_at
GROUP BY g.month_end, g.known_at
