SELECT order_id, order_item_id, source_id, category_id, product_id, group_id, net_units, sls_price, rtn_price,
  net_discnt, net_sales, net_cost, gross_profit, trans_date, written_flag, kit_status, store_id, product_type_id,
  max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM sales_detail GROUP BY ALL
