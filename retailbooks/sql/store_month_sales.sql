SELECT store_id, last_day(trans_date) AS month_end, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales,
  CAST(sum(net_cost) AS DECIMAL(38,2)) AS net_cost, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE net_units < 0) AS BIGINT) AS return_rows
FROM sales_detail GROUP BY 1, 2
