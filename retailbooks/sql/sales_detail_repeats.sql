SELECT order_id, order_item_id, source_id, trans_date, net_units, net_sales, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT loaded_at) AS BIGINT) AS load_times, CAST(net_sales * (count(*) - 1) AS DECIMAL(38,2)) AS extra_net_sales
FROM sales_detail
GROUP BY order_id, order_item_id, source_id, category_id, product_id, group_id, net_units, sls_price, rtn_price, net_discnt,
  net_sales, net_cost, gross_profit, trans_date, written_flag, kit_status, store_id, product_type_id
HAVING count(*) > 1
