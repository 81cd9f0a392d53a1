WITH inv AS (SELECT * FROM invoice_headers WHERE trans_code_id = '0' AND finance_payment_type_id IS NOT NULL),
ids AS (SELECT finance_payment_type_id AS id, count(*) AS rows, count(DISTINCT order_id) AS orders,
          CAST(sum(tot_invc_amt) AS DECIMAL(38,2)) AS amount, min(invoice_date) AS first_date, max(invoice_date) AS last_date
        FROM inv GROUP BY 1),
st AS (SELECT ids.id,
         count(f.plan_id) AS plans,
         count(g.group_id) AS grouped
       FROM ids LEFT JOIN finance_plans f ON ids.id = f.plan_id LEFT JOIN plan_groups g ON f.group_id = g.group_id
       GROUP BY ids.id)
SELECT ids.id AS finance_payment_type_id, CASE WHEN st.plans = 0 THEN 'no_plan' ELSE 'no_group' END AS reason,
  CAST(rows AS BIGINT) AS rows, CAST(orders AS BIGINT) AS orders, amount, first_date, last_date
FROM ids JOIN st USING (id) WHERE st.plans = 0 OR st.grouped = 0
