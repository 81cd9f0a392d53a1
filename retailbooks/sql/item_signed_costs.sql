SELECT s.order_id, s.order_item_id, CAST(sum(s.net_sales) AS DECIMAL(38,2)) AS net_sales,
  CAST(sum(CASE WHEN s.net_sales < 0 THEN -c.addon1_cost ELSE c.addon1_cost END) AS DECIMAL(38,2)) AS intl_freight,
  CAST(sum(CASE WHEN s.net_sales < 0 THEN -c.addon2_cost ELSE c.addon2_cost END) AS DECIMAL(38,2)) AS intl_duty,
  CAST(sum(CASE WHEN s.net_sales < 0 THEN -c.landed_freight ELSE c.landed_freight END) AS DECIMAL(38,2)) AS domestic_freight,
  CAST(count(c.order_id) AS BIGINT) AS cost_rows
FROM sales_detail s LEFT JOIN invoice_item_costs c ON s.order_id = c.order_id AND s.order_item_id = c.item_id
GROUP BY 1, 2
