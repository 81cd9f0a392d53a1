WITH checked AS (
  SELECT s.*, concat_ws(',',
    CASE WHEN net_sales IS DISTINCT FROM sls_price - rtn_price - net_discnt OR net_sales IS NULL THEN 'amounts' END,
    CASE WHEN gross_profit IS DISTINCT FROM net_sales - net_cost OR gross_profit IS NULL THEN 'profit' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = s.category_id) THEN 'category' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) THEN 'product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM invoice_headers i WHERE i.order_id = s.order_id AND i.source_id = s.source_id) THEN 'invoice' END
  ) AS faults
  FROM sales_detail s
)
SELECT * FROM checked WHERE faults <> ''
