WITH m AS (SELECT date_trunc('month', trans_date)::DATE AS month, sum(net_sales) AS ns FROM sales_detail GROUP BY 1),
months AS (SELECT d::DATE AS month FROM (SELECT min(month) lo, max(month) hi FROM m), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
span AS (SELECT min(month) AS lo FROM months)
SELECT months.month,
  CAST(coalesce((SELECT sum(ns) FROM m WHERE m.month > months.month - INTERVAL 12 MONTH AND m.month <= months.month), 0) AS DECIMAL(38,2)) AS t12m_net_sales,
  CAST((SELECT count(*) FROM months x WHERE x.month > months.month - INTERVAL 12 MONTH AND x.month <= months.month) AS INTEGER) AS months_in_window,
  CASE WHEN months.month - INTERVAL 12 MONTH >= (SELECT lo FROM span) THEN
    CAST(coalesce((SELECT sum(ns) FROM m WHERE m.month > months.month - INTERVAL 24 MONTH AND m.month <= months.month - INTERVAL 12 MONTH), 0) AS DECIMAL(38,2))
  END AS prior_t12m_net_sales
FROM months
