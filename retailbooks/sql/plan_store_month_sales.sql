WITH joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt, i.store_id, coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
)
SELECT store_id, last_day(invoice_date) AS month_end, group_name, CAST(sum(tot_invc_amt) AS DECIMAL(38,2)) AS amount,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows
FROM joined GROUP BY 1, 2, 3
