SELECT c.order_id, c.item_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum(addon1_cost) AS DECIMAL(38,2)) AS addon1_cost,
  CAST(sum(addon2_cost) AS DECIMAL(38,2)) AS addon2_cost, CAST(sum(landed_freight) AS DECIMAL(38,2)) AS landed_freight
FROM invoice_item_costs c
WHERE NOT EXISTS (SELECT 1 FROM sales_detail s WHERE s.order_id = c.order_id AND s.order_item_id = c.item_id)
GROUP BY c.order_id, c.item_id
