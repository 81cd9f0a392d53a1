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
accounts AS (
  SELECT g.period_ending_date AS month_end, g.account, sum(g.net_functional_amount) AS amount
  FROM gl_totals g
  LEFT JOIN chart_accounts a ON g.account = a.account
  LEFT JOIN finance_dims f ON g.finance_dimension3 = f.finance_dimension3
  WHERE g.account BETWEEN '300000' AND '900000' AND g.period_ending_date = last_day(g.period_ending_date)
  GROUP BY 1, 2
),
ledger AS (
  SELECT month_end,
    -coalesce(sum(CASE WHEN account = '405100' THEN amount END), 0)::DOUBLE AS g1,
    -coalesce(sum(CASE WHEN account = '405300' THEN amount END), 0)::DOUBLE AS g2,
    -coalesce(sum(CASE WHEN account = '405000' THEN amount END), 0)::DOUBLE AS g3,
    -coalesce(sum(CASE WHEN account = '405400' THEN amount END), 0)::DOUBLE AS g4,
    -coalesce(sum(CASE WHEN account IN ('405600', '406200') THEN amount END), 0)::DOUBLE AS other,
    -coalesce(sum(CASE WHEN account IN ('405200', '406500') THEN amount END), 0)::DOUBLE AS burden,
    coalesce(sum(CASE WHEN account BETWEEN '310000' AND '310152' THEN amount END), 0)::DOUBLE AS discounts
  FROM accounts GROUP BY 1
),
totals AS (
  SELECT month_end, coalesce(nullif(sum(x1), 0), 1)::DOUBLE AS t1, coalesce(nullif(sum(x2), 0), 1)::DOUBLE AS t2,
    coalesce(nullif(sum(x3), 0), 1)::DOUBLE AS t3, coalesce(nullif(sum(x4), 0), 1)::DOUBLE AS t4,
    coalesce(nullif(sum(volume), 0), 1)::DOUBLE AS tv, coalesce(nullif(sum(net_sales), 0), 1)::DOUBLE AS ts
  FROM items GROUP BY 1
),
shared AS (
  SELECT i.*, net_cost - (x1 + x2 + x3 + x4) AS factory_cost,
    coalesce(l.discounts, 0) * coalesce(net_sales, 0)::DOUBLE / ts AS discount_share,
    -(coalesce(g1, 0) * coalesce(x1, 0)::DOUBLE / t1 + coalesce(g2, 0) * coalesce(x2, 0)::DOUBLE / t2
      + coalesce(g3, 0) * coalesce(x3, 0)::DOUBLE / t3 + coalesce(g4, 0) * coalesce(x4, 0)::DOUBLE / t4
      + coalesce(other, 0) * coalesce(volume, 0)::DOUBLE / tv) AS freight_share,
    -coalesce(l.burden, 0) * coalesce(volume, 0)::DOUBLE / tv AS burden_share
  FROM items i JOIN totals t ON i.month_end = t.month_end LEFT JOIN ledger l ON i.month_end = l.month_end
)
SELECT month_end, order_id, order_item_id, product_id, category_id, family, repossession,
  CAST(net_units AS DECIMAL(38,2)) AS net_units, CAST(net_sales AS DECIMAL(38,2)) AS net_sales,
  CAST(factory_cost AS DECIMAL(38,2)) AS factory_cost,
  discount_share AS discounts, freight_share AS freight, burden_share AS burden,
  net_sales::DOUBLE - discount_share - factory_cost::DOUBLE - freight_share - burden_share AS gross_margin
FROM shared
