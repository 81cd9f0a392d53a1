SELECT family, CASE WHEN family IN ('<Unknown>', 'BULKITEMS', 'FLOORING', 'HOMEOFFICE', 'OUTDR FURN', 'SPECLORDER', 'PROMO', 'HISTORY')
  THEN 'MISC' ELSE family END AS report_family, CAST(count(DISTINCT category_id) AS BIGINT) AS categories
FROM categories GROUP BY family
