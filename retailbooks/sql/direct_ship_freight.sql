WITH params AS (
  SELECT date_trunc('month', max(trans_date))::DATE AS f, last_day(max(trans_date)) AS t FROM sales_detail
),
preagg AS (
  SELECT s.category_id, s.order_id, s.order_item_id, s.source_id, s.product_id, s.group_id,
    CAST(sum(s.net_units) AS DECIMAL(38,2)) AS net_units, CAST(sum(s.net_sales) AS DECIMAL(38,2)) AS net_sales,
    CAST(sum(s.net_cost) AS DECIMAL(38,2)) AS net_cost
  FROM sales_detail s CROSS JOIN params
  WHERE s.trans_date BETWEEN params.f AND params.t AND s.written_flag = '0' AND s.kit_status <> 'M'
    AND s.store_id <> '9093' AND s.product_type_id = '1'
  GROUP BY ALL
),
sij AS (
  SELECT p.*, i.repossession FROM preagg p
  JOIN invoice_headers i ON p.order_id = i.order_id AND p.source_id = i.source_id
  WHERE i.repossession NOT IN (1, -1)
),
dsf AS (
  SELECT order_id, item_id, CAST(sum(addon3_cost) AS DECIMAL(38,2)) AS direct_ship_freight
  FROM item_product_info CROSS JOIN params WHERE date_created BETWEEN params.f AND params.t GROUP BY ALL
),
items AS (
  SELECT params.t AS month_end, s.repossession, s.order_id, s.order_item_id, s.product_id, s.category_id,
    pr.cubic_feet, pr.piece_conv_factor, c.family,
    CAST(sum(s.net_sales) AS DECIMAL(38,2)) AS net_sales,
    CAST(sum(s.net_cost) AS DECIMAL(38,2)) AS net_cost,
    CAST(sum(s.net_units) AS DECIMAL(38,2)) AS net_units,
    CAST(sum(CASE WHEN pr.cubic_feet = 0 THEN 0 WHEN starts_with(s.group_id, 'DRCT') THEN 0
             ELSE pr.cubic_feet * s.net_units END) AS DECIMAL(38,4)) AS volume,
    CAST(sum(CASE WHEN s.net_sales < 0 THEN -ic.addon1_cost ELSE ic.addon1_cost END) AS DECIMAL(38,2)) AS intl_freight,
    CAST(sum(CASE WHEN s.net_sales < 0 THEN -ic.addon2_cost ELSE ic.addon2_cost END) AS DECIMAL(38,2)) AS intl_duty,
    CAST(sum(CASE WHEN s.net_sales < 0 THEN -ic.landed_freight ELSE ic.landed_freight END) AS DECIMAL(38,2)) AS domestic_freight,
    CAST(coalesce(sum(CASE WHEN s.net_sales < 0 THEN -d.direct_ship_freight ELSE d.direct_ship_freight END), 0) AS DECIMAL(38,2))
      AS direct_ship_freight
  FROM sij s CROSS JOIN params
  LEFT JOIN categories c ON s.category_id = c.category_id
  LEFT JOIN products pr ON s.product_id = pr.product_id
  LEFT JOIN invoice_item_costs ic ON s.order_id = ic.order_id AND s.order_item_id = ic.item_id
  LEFT JOIN dsf d ON s.order_id = d.order_id AND s.order_item_id = d.item_id
  GROUP BY params.t, s.repossession, s.order_id, s.order_item_id, s.product_id, s.category_id, pr.cubic_feet,
    pr.piece_conv_factor, c.family
),
items2 AS (
  SELECT *, CAST(net_cost - (intl_freight + intl_duty + domestic_freight + direct_ship_freight) AS DECIMAL(38,2)) AS factory_cost
  FROM items
),
fam AS (
  SELECT month_end, family, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales, CAST(sum(net_units) AS DECIMAL(38,2)) AS net_units,
    CAST(sum(volume) AS DECIMAL(38,4)) AS volume, CAST(sum(intl_freight) AS DECIMAL(38,2)) AS intl_freight,
    CAST(sum(intl_duty) AS DECIMAL(38,2)) AS intl_duty, CAST(sum(domestic_freight) AS DECIMAL(38,2)) AS domestic_freight,
    CAST(sum(direct_ship_freight) AS DECIMAL(38,2)) AS direct_ship_freight, CAST(sum(factory_cost) AS DECIMAL(38,2)) AS factory_cost
  FROM items2 GROUP BY ALL
)
SELECT * FROM dsf
