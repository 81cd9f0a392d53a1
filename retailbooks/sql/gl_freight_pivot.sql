WITH params AS (
  SELECT date_trunc('month', max(trans_date))::DATE AS f, last_day(max(trans_date)) AS t FROM sales_detail
),
gl_accounts AS (
  SELECT g.period_ending_date, g.account, CAST(sum(g.net_functional_amount) AS DECIMAL(38,2)) AS trans_amt
  FROM gl_totals g
  LEFT JOIN chart_accounts ca ON g.account = ca.account
  LEFT JOIN finance_dims fd ON g.finance_dimension3 = fd.finance_dimension3
  CROSS JOIN params
  WHERE g.period_ending_date BETWEEN params.f AND params.t AND g.account BETWEEN '300000' AND '900000'
  GROUP BY g.period_ending_date, g.account
  HAVING sum(g.net_functional_amount) <> 0
),
freight AS (
  SELECT period_ending_date,
    CAST(-sum(CASE WHEN account = '405100' THEN trans_amt END) AS DECIMAL(38,2)) AS intl_freight,
    CAST(-sum(CASE WHEN account = '405300' THEN trans_amt END) AS DECIMAL(38,2)) AS intl_duty,
    CAST(-sum(CASE WHEN account = '405000' THEN trans_amt END) AS DECIMAL(38,2)) AS domestic_freight,
    CAST(-sum(CASE WHEN account = '405400' THEN trans_amt END) AS DECIMAL(38,2)) AS direct_ship_freight,
    CAST(-sum(CASE WHEN account IN ('405600', '406200') THEN trans_amt END) AS DECIMAL(38,2)) AS other_freight,
    CAST(-sum(CASE WHEN account IN ('405200', '406500') THEN trans_amt END) AS DECIMAL(38,2)) AS burden
  FROM gl_accounts GROUP BY 1
)
SELECT * FROM freight
