SELECT family_id, CAST(count(DISTINCT product_key) AS BIGINT) AS products FROM dim_products WHERE obsolete = 0 AND product_type_id = '1' GROUP BY 1
