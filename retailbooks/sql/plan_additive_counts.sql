WITH params AS (
  SELECT last_day(max(invoice_date)) AS ce FROM invoice_headers
),
w AS (
  SELECT date_trunc('month', ce)::DATE AS cs, ce,
         date_trunc('month', ce - INTERVAL 12 MONTH)::DATE AS ps,
         last_day(ce - INTERVAL 12 MONTH) AS pe
  FROM params
),
joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt,
         coalesce(i.finance_payment_type_id, 'Cash') AS plan_id,
         coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
),
daily AS (
  SELECT j.invoice_date, last_day(j.invoice_date) AS month_end, j.plan_id, j.group_name,
    CAST(CASE WHEN j.invoice_date BETWEEN w.cs AND w.ce THEN sum(j.tot_invc_amt) END AS DECIMAL(38,2)) AS current_amt,
    CAST(CASE WHEN j.invoice_date BETWEEN w.ps AND w.pe THEN sum(j.tot_invc_amt) END AS DECIMAL(38,2)) AS prior_amt,
    CAST(CASE WHEN j.invoice_date BETWEEN w.cs AND w.ce THEN count(DISTINCT j.order_id) END AS BIGINT) AS current_orders,
    CAST(CASE WHEN j.invoice_date BETWEEN w.ps AND w.pe THEN count(DISTINCT j.order_id) END AS BIGINT) AS prior_orders,
    CAST(sum(j.tot_invc_amt) AS DECIMAL(38,2)) AS total_amt
  FROM joined j CROSS JOIN w
  WHERE j.invoice_date BETWEEN w.ps AND w.ce
  GROUP BY j.invoice_date, j.plan_id, j.group_name, w.cs, w.ce, w.ps, w.pe
),
addv AS (
  SELECT 'current' AS period, group_name, sum(current_orders) AS additive_orders FROM daily
  WHERE current_orders IS NOT NULL GROUP BY group_name
  UNION ALL
  SELECT 'prior' AS period, group_name, sum(prior_orders) AS additive_orders FROM daily
  WHERE prior_orders IS NOT NULL GROUP BY group_name
),
dist AS (
  SELECT CASE WHEN j.invoice_date BETWEEN w.cs AND w.ce THEN 'current' ELSE 'prior' END AS period, j.group_name,
    count(DISTINCT j.order_id) AS distinct_orders, sum(j.tot_invc_amt) AS amount
  FROM joined j CROSS JOIN w
  WHERE j.invoice_date BETWEEN w.cs AND w.ce OR j.invoice_date BETWEEN w.ps AND w.pe
  GROUP BY 1, 2
)
SELECT period, group_name, CAST(additive_orders AS BIGINT) AS additive_orders,
  CAST(distinct_orders AS BIGINT) AS distinct_orders, CAST(amount AS DECIMAL(38,2)) AS amount
FROM dist JOIN addv USING (period, group_name)
