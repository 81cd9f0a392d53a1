WITH joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt,
         coalesce(i.finance_payment_type_id, 'Cash') AS plan_id,
         coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
),
days AS (SELECT DISTINCT group_name, invoice_date FROM joined)
SELECT d.group_name, d.invoice_date,
  CAST(sum(CASE WHEN j.invoice_date = d.invoice_date THEN j.tot_invc_amt END) AS DECIMAL(38,2)) AS day_amt,
  CAST(count(DISTINCT CASE WHEN j.invoice_date = d.invoice_date THEN j.order_id END) AS BIGINT) AS day_orders,
  CAST(sum(j.tot_invc_amt) AS DECIMAL(38,2)) AS mtd_amt,
  CAST(count(DISTINCT j.order_id) AS BIGINT) AS mtd_orders
FROM days d JOIN joined j
  ON j.group_name = d.group_name AND j.invoice_date BETWEEN date_trunc('month', d.invoice_date) AND d.invoice_date
GROUP BY d.group_name, d.invoice_date
