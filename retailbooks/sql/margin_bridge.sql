WITH sold AS (
  SELECT last_day(trans_date) AS month_end, category_id, order_id, order_item_id, source_id, product_id, group_id,
    sum(net_units) AS net_units, sum(net_sales) AS net_sales, sum(net_cost) AS net_cost
  FROM sales_detail
  WHERE written_flag = '0' AND kit_status <> 'M' AND store_id <> '9093' AND product_type_id = '1'
  GROUP BY ALL
),
direct AS (
  SELECT last_day(date_created) AS month_end, order_id, item_id, sum(addon3_cost) AS cost
  FROM item_product_info WHERE date_created IS NOT NULL GROUP BY ALL
),
joined AS (
  SELECT s.*, i.repossession, p.cubic_feet, p.piece_conv_factor, c.family, k.addon1_cost, k.addon2_cost, k.landed_freight, d.cost,
    CASE WHEN s.net_sales < 0 THEN -1 ELSE 1 END AS sign
  FROM sold s
  JOIN invoice_headers i ON s.order_id = i.order_id AND s.source_id = i.source_id AND i.repossession NOT IN (1, -1)
  LEFT JOIN categories c ON s.category_id = c.category_id
  LEFT JOIN products p ON s.product_id = p.product_id
  LEFT JOIN invoice_item_costs k ON s.order_id = k.order_id AND s.order_item_id = k.item_id
  LEFT JOIN direct d ON s.order_id = d.order_id AND s.order_item_id = d.item_id AND s.month_end = d.month_end
),
items AS (
  SELECT month_end, repossession, order_id, order_item_id, product_id, category_id, family,
    sum(net_units) AS net_units, sum(net_sales) AS net_sales, sum(net_cost) AS net_cost,
    sum(CASE WHEN cubic_feet = 0 OR starts_with(group_id, 'DRCT') THEN 0 ELSE cubic_feet * net_units END) AS volume,
    sum(sign * addon1_cost) AS x1, sum(sign * addon2_cost) AS x2, sum(sign * landed_freight) AS x3, coalesce(sum(sign * cost), 0) AS x4
  FROM joined
  GROUP BY month_end, repossession, order_id, order_item_id, product_id, category_id, family, cubic_feet, piece_conv_factor
),
latest AS (SELECT last_day(max(trans_date)) AS cy FROM sales_detail),
periods AS (SELECT cy, last_day((cy - INTERVAL 13 MONTH)::DATE) AS py FROM latest),
products AS (
  SELECT family, product_id,
    coalesce(sum(CASE WHEN month_end = py THEN net_units END), 0)::DOUBLE AS u0, coalesce(sum(CASE WHEN month_end = cy THEN net_units END), 0)::DOUBLE AS u1,
    coalesce(sum(CASE WHEN month_end = py THEN net_sales END), 0) AS s0, coalesce(sum(CASE WHEN month_end = cy THEN net_sales END), 0) AS s1,
    coalesce(sum(CASE WHEN month_end = py THEN net_cost END), 0) AS c0, coalesce(sum(CASE WHEN month_end = cy THEN net_cost END), 0) AS c1
  FROM items, periods WHERE month_end IN (cy, py) GROUP BY 1, 2
)
SELECT family, CAST(sum(s0 - c0) AS DECIMAL(38,2)) AS py_profit,
  coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * (s0 - c0)::DOUBLE / u0 END), 0) AS volume_effect,
  coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN s1::DOUBLE - u1 * s0::DOUBLE / u0 END), 0) AS price_effect,
  coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN u1 * c0::DOUBLE / u0 - c1::DOUBLE END), 0) AS cost_effect,
  CAST(coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE s1 - c1 END), 0) AS DECIMAL(38,2)) AS new_effect,
  CAST(coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE c0 - s0 END), 0) AS DECIMAL(38,2)) AS dropped_effect,
  CAST(sum(s1 - c1) AS DECIMAL(38,2)) AS cy_profit
FROM products GROUP BY family
