WITH joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt,
         coalesce(i.finance_payment_type_id, 'Cash') AS plan_id,
         coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
),
day AS (SELECT invoice_date, plan_id, group_name, count(DISTINCT order_id) AS n FROM joined GROUP BY ALL),
m AS (SELECT last_day(invoice_date) AS month_end, group_name, count(DISTINCT order_id) AS month_orders,
             CAST(sum(tot_invc_amt) AS DECIMAL(38,2)) AS amount FROM joined GROUP BY ALL),
d AS (SELECT last_day(invoice_date) AS month_end, group_name, sum(n) AS day_order_sum FROM day GROUP BY ALL)
SELECT m.month_end, m.group_name, CAST(month_orders AS BIGINT) AS month_orders, CAST(day_order_sum AS BIGINT) AS day_order_sum,
  CAST(day_order_sum - month_orders AS BIGINT) AS excess, amount
FROM m JOIN d USING (month_end, group_name)
