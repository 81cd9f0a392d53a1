WITH sold AS (
  SELECT store_id, date_trunc('month', trans_date)::DATE AS month, coalesce(sum(net_sales), 0) AS sold
  FROM sales_detail
  WHERE written_flag = '0' AND kit_status <> 'M' AND store_id <> '9093' AND product_type_id = '1'
  GROUP BY 1, 2
),
months AS (
  SELECT m::DATE AS month
  FROM (SELECT min(month) AS f, max(month) AS t FROM sold), range(f + INTERVAL 12 MONTH, t + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)
),
comparable AS (
  SELECT m.month, s.store_id FROM months m JOIN sold s ON s.month BETWEEN m.month - INTERVAL 12 MONTH AND m.month
  GROUP BY 1, 2 HAVING count(*) = 13
),
sums AS (
  SELECT m.month,
    (SELECT count(*) FROM sold s WHERE s.month = m.month) AS stores,
    (SELECT count(*) FROM comparable c WHERE c.month = m.month) AS comparable_stores,
    (SELECT coalesce(sum(sold), 0) FROM sold s WHERE s.month = m.month) AS n,
    (SELECT coalesce(sum(sold), 0) FROM sold s WHERE s.month = m.month - INTERVAL 12 MONTH) AS p,
    (SELECT coalesce(sum(sold), 0) FROM sold s JOIN comparable c USING (store_id) WHERE c.month = m.month AND s.month = m.month) AS cn,
    (SELECT coalesce(sum(sold), 0) FROM sold s JOIN comparable c USING (store_id) WHERE c.month = m.month AND s.month = m.month - INTERVAL 12 MONTH) AS cp
  FROM months m
)
SELECT month, stores, comparable_stores, CAST(n AS DECIMAL(38,2)) AS net_sales, CAST(p AS DECIMAL(38,2)) AS prior_net_sales,
  CAST(n - p AS DOUBLE) / nullif(CAST(p AS DOUBLE), 0) AS growth,
  CAST(cn AS DECIMAL(38,2)) AS comparable_net_sales, CAST(cp AS DECIMAL(38,2)) AS comparable_prior_net_sales,
  CAST(cn - cp AS DOUBLE) / nullif(CAST(cp AS DOUBLE), 0) AS comparable_growth
FROM sums
