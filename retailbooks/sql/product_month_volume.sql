SELECT last_day(s.trans_date) AS month_end, s.product_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(s.net_units) AS DECIMAL(38,2)) AS net_units,
  CAST(sum(CASE WHEN p.cubic_feet = 0 THEN 0 WHEN starts_with(s.group_id, 'DRCT') THEN 0 ELSE p.cubic_feet * s.net_units END) AS DECIMAL(38,4)) AS volume,
  bool_or(p.product_id IS NOT NULL) AS known_product
FROM sales_detail s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2
