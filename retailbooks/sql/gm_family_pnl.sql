WITH params AS (
  SELECT date_trunc('month', max(trans_date))::DATE AS f, last_day(max(trans_date)) AS t FROM sales_detail
),
gl_accounts AS (
  SELECT g.period_ending_date, g.account, CAST(sum(g.net_functional_amount) AS DECIMAL(38,2)) AS trans_amt
  FROM gl_totals g
  LEFT JOIN chart_accounts ca ON g.account = ca.account
  LEFT JOIN finance_dims fd ON g.finance_dimension3 = fd.finance_dimension3
  CROSS JOIN params
  WHERE g.period_ending_date BETWEEN params.f AND params.t AND g.account BETWEEN '300000' AND '900000'
  GROUP BY g.period_ending_date, g.account
  HAVING sum(g.net_functional_amount) <> 0
),
discounts AS (
  SELECT period_ending_date, CAST(sum(trans_amt) AS DECIMAL(38,2)) AS discounts
  FROM gl_accounts WHERE account BETWEEN '310000' AND '310152' GROUP BY 1
),
freight AS (
  SELECT period_ending_date,
    CAST(-sum(CASE WHEN account = '405100' THEN trans_amt END) AS DECIMAL(38,2)) AS intl_freight,
    CAST(-sum(CASE WHEN account = '405300' THEN trans_amt END) AS DECIMAL(38,2)) AS intl_duty,
    CAST(-sum(CASE WHEN account = '405000' THEN trans_amt END) AS DECIMAL(38,2)) AS domestic_freight,
    CAST(-sum(CASE WHEN account = '405400' THEN trans_amt END) AS DECIMAL(38,2)) AS direct_ship_freight,
    CAST(-sum(CASE WHEN account IN ('405600', '406200') THEN trans_amt END) AS DECIMAL(38,2)) AS other_freight,
    CAST(-sum(CASE WHEN account IN ('405200', '406500') THEN trans_amt END) AS DECIMAL(38,2)) AS burden
  FROM gl_accounts GROUP BY 1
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
),
tot AS (
  SELECT sum(net_sales) AS tns, sum(volume) AS tv, sum(intl_freight) AS t1, sum(intl_duty) AS t2,
         sum(domestic_freight) AS t3, sum(direct_ship_freight) AS t4 FROM fam
),
gl_end AS (SELECT fr.*, d.discounts FROM params LEFT JOIN freight fr ON fr.period_ending_date = params.t
           LEFT JOIN discounts d ON d.period_ending_date = params.t),
alloc AS (
  SELECT fam.*, gl_end.burden, gl_end.discounts,
    CAST(round(
      CAST(fam.intl_freight + fam.intl_duty + fam.domestic_freight + fam.direct_ship_freight AS DOUBLE)
      - (CAST(fam.intl_freight AS DOUBLE) / (CASE WHEN t1 = 0 THEN 1 ELSE t1 END) * ((CASE WHEN t1 = 0 THEN 1 ELSE t1 END) + gl_end.intl_freight)
       + CAST(fam.intl_duty AS DOUBLE) / (CASE WHEN t2 = 0 THEN 1 ELSE t2 END) * ((CASE WHEN t2 = 0 THEN 1 ELSE t2 END) + gl_end.intl_duty)
       + CAST(fam.domestic_freight AS DOUBLE) / (CASE WHEN t3 = 0 THEN 1 ELSE t3 END) * ((CASE WHEN t3 = 0 THEN 1 ELSE t3 END) + gl_end.domestic_freight)
       + CAST(fam.direct_ship_freight AS DOUBLE) / (CASE WHEN t4 = 0 THEN 1 ELSE t4 END) * ((CASE WHEN t4 = 0 THEN 1 ELSE t4 END) + gl_end.direct_ship_freight))
      - gl_end.other_freight * (CAST(fam.volume AS DOUBLE) / (CASE WHEN tv = 0 THEN 1 ELSE tv END))
    ) AS DECIMAL(18,0)) AS freight_raw
  FROM fam CROSS JOIN tot CROSS JOIN gl_end
),
live AS (SELECT DISTINCT family_id FROM dim_products WHERE obsolete = 0 AND product_type_id = '1'),
pnl_g AS (
  SELECT a.month_end,
    CASE WHEN a.family IN ('<Unknown>', 'BULKITEMS', 'FLOORING', 'HOMEOFFICE', 'OUTDR FURN', 'SPECLORDER', 'PROMO', 'HISTORY')
         THEN 'MISC' ELSE a.family END AS family,
    sum(a.net_sales) AS ns, sum(a.net_units) AS u, sum(a.factory_cost) AS fc,
    sum(FR) AS fr, sum(a.volume) AS vol, sum(a.discounts) AS ds, sum(a.burden) AS bu,
    max(tot.tns) AS tns, max(tot.tv) AS tv
  FROM (SELECT *, coalesce(freight_raw, 0) AS FR FROM alloc) a JOIN live ON a.family = live.family_id CROSS JOIN tot
  GROUP BY 1, 2
),
pnl AS (
  SELECT month_end, family,
    CAST(u / 1000 AS DECIMAL(18,0)) AS net_units,
    CAST(CAST(ns / 1000 AS DECIMAL(18,0)) - CAST(CAST(ns AS DOUBLE) / CAST(tns AS DOUBLE) * CAST(ds AS DOUBLE) / 1000 AS DECIMAL(18,0)) AS DECIMAL(18,0)) AS net_sales,
    CAST(CAST(round(CAST(ns AS DOUBLE) / CAST(tns AS DOUBLE) * 100, 2) AS DECIMAL(18,2)) AS VARCHAR) || '%' AS sales_mix,
    CAST(fc / 1000 AS DECIMAL(18,0)) AS factory_cost,
    CAST(fr / 1000 AS DECIMAL(18,0)) AS freight,
    CAST(-CAST(round(CAST(bu AS DOUBLE) / 1000 * (CAST(vol AS DOUBLE) / CAST(tv AS DOUBLE))) AS DECIMAL(18,0)) AS DECIMAL(18,0)) AS burden
  FROM pnl_g
)
SELECT * FROM pnl WHERE net_sales IS NOT NULL
