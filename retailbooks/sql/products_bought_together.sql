WITH bought AS (
  SELECT DISTINCT order_id, product_id FROM sales_detail
  WHERE written_flag = '0' AND kit_status <> 'M' AND store_id <> '9093' AND product_type_id = '1' AND net_units > 0
),
counts AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
  CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
