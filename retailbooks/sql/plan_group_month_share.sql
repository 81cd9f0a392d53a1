WITH joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt,
         coalesce(i.finance_payment_type_id, 'Cash') AS plan_id,
         coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
),
g AS (SELECT last_day(invoice_date) AS month_end, group_name, CAST(sum(tot_invc_amt) AS DECIMAL(38,2)) AS amount
      FROM joined GROUP BY ALL),
t AS (SELECT month_end, CAST(sum(amount) AS DECIMAL(38,2)) AS month_amount FROM g GROUP BY ALL)
SELECT g.month_end, g.group_name, g.amount, t.month_amount,
  CASE WHEN t.month_amount = 0 THEN NULL ELSE CAST(g.amount AS DOUBLE) / CAST(t.month_amount AS DOUBLE) END AS share
FROM g JOIN t USING (month_end)
