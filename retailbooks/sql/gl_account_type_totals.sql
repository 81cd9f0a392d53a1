SELECT last_day(g.period_ending_date) AS month_end, ca.account_type, CAST(sum(g.net_functional_amount) AS DECIMAL(38,2)) AS amount,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT g.account) AS BIGINT) AS accounts
FROM gl_totals g LEFT JOIN chart_accounts ca ON g.account = ca.account GROUP BY 1, 2
