SELECT 'finance_plans' AS table_name, plan_id AS key_text, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT t) AS BIGINT) AS variants FROM finance_plans t WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
UNION ALL
SELECT 'categories', category_id, count(*), count(DISTINCT t) FROM categories t WHERE category_id IS NOT NULL
GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'finance_dims', finance_dimension3, count(*), count(DISTINCT t) FROM finance_dims t WHERE finance_dimension3 IS NOT NULL
GROUP BY finance_dimension3 HAVING count(*) > 1
UNION ALL
SELECT 'chart_accounts', account, count(*), count(DISTINCT t) FROM chart_accounts t WHERE account IS NOT NULL
GROUP BY account HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', CAST(product_key AS VARCHAR), count(*), count(DISTINCT t) FROM dim_products t
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'invoice_headers', CAST(order_id AS VARCHAR) || '|' || CAST(source_id AS VARCHAR), count(*), count(DISTINCT t)
FROM invoice_headers t WHERE order_id IS NOT NULL AND source_id IS NOT NULL GROUP BY order_id, source_id HAVING count(*) > 1
UNION ALL
SELECT 'invoice_item_costs', CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR), count(*), count(DISTINCT t)
FROM invoice_item_costs t WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id HAVING count(*) > 1
