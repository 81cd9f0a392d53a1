WITH params AS (
  SELECT date_trunc('month', max(trans_date))::DATE AS f, last_day(max(trans_date)) AS t FROM sales_detail
),
g AS (SELECT gl_totals.* FROM gl_totals CROSS JOIN params WHERE period_ending_date BETWEEN params.f AND params.t)
SELECT 'account' AS kind, account AS code, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(net_functional_amount) AS DECIMAL(38,2)) AS amount, account BETWEEN '300000' AND '900000' AS in_report_range
FROM g WHERE NOT EXISTS (SELECT 1 FROM chart_accounts c WHERE c.account = g.account) GROUP BY account
UNION ALL
SELECT 'dimension', finance_dimension3, CAST(count(*) AS BIGINT), CAST(sum(net_functional_amount) AS DECIMAL(38,2)), false
FROM g WHERE finance_dimension3 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM finance_dims d WHERE d.finance_dimension3 = g.finance_dimension3)
GROUP BY finance_dimension3
