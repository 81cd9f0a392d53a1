WITH joined AS (
  SELECT i.order_id, i.invoice_date, i.tot_invc_amt,
         coalesce(i.finance_payment_type_id, 'Cash') AS plan_id,
         coalesce(g.group_name, 'Cash') AS group_name
  FROM invoice_headers i
  LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
  LEFT JOIN plan_groups g ON f.group_id = g.group_id
  WHERE i.trans_code_id = '0'
),
m AS (SELECT group_name, last_day(invoice_date) AS month_end, sum(tot_invc_amt) AS amount FROM joined GROUP BY ALL),
span AS (SELECT min(month_end) AS lo, max(month_end) AS hi FROM m),
months AS (SELECT last_day(d::DATE) AS month_end FROM span, range(date_trunc('month', lo), hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
grid AS (SELECT g.group_name, months.month_end FROM (SELECT DISTINCT group_name FROM m) g CROSS JOIN months)
SELECT grid.group_name, grid.month_end, CAST(coalesce(cur.amount, 0) AS DECIMAL(38,2)) AS amount,
  CAST(coalesce((SELECT sum(x.amount) FROM m x WHERE x.group_name = grid.group_name
      AND x.month_end > last_day(grid.month_end - INTERVAL 12 MONTH) AND x.month_end <= grid.month_end), 0) AS DECIMAL(38,2)) AS t12m_amount,
  CAST(least(12, (SELECT count(*) FROM months mm WHERE mm.month_end <= grid.month_end)) AS INTEGER) AS months_in_window
FROM grid LEFT JOIN m cur ON cur.group_name = grid.group_name AND cur.month_end = grid.month_end
