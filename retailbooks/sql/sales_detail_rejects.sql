WITH params AS (
  SELECT date_trunc('month', max(trans_date))::DATE AS f, last_day(max(trans_date)) AS t FROM sales_detail
)
SELECT CASE WHEN written_flag IS NULL OR written_flag <> '0' THEN 'written'
  WHEN kit_status = 'M' THEN 'kit_member' WHEN kit_status IS NULL THEN 'no_kit_status'
  WHEN store_id = '9093' THEN 'warehouse' WHEN store_id IS NULL THEN 'no_store'
  WHEN product_type_id IS NULL OR product_type_id <> '1' THEN 'product_type' ELSE 'kept' END AS reason,
  CAST(count(*) AS BIGINT) AS rows, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales
FROM sales_detail CROSS JOIN params WHERE trans_date BETWEEN params.f AND params.t GROUP BY 1
