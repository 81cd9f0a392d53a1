WITH ids AS (
  SELECT finance_payment_type_id AS id, count(*) AS rows, sum(tot_invc_amt) AS amount
  FROM invoice_headers WHERE finance_payment_type_id IS NOT NULL GROUP BY 1
),
gap AS (SELECT * FROM ids WHERE NOT EXISTS (SELECT 1 FROM finance_plans p WHERE p.plan_id = ids.id))
SELECT gap.id AS finance_payment_type_id, min(p.plan_id) AS matched_plan, CAST(gap.rows AS BIGINT) AS rows,
  CAST(gap.amount AS DECIMAL(38,2)) AS amount
FROM gap JOIN finance_plans p ON upper(trim(gap.id, ' ')) = upper(trim(p.plan_id, ' '))
GROUP BY gap.id, gap.rows, gap.amount
