WITH d AS (SELECT DISTINCT * FROM invoice_headers),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, source_id, invoice_date ORDER BY loaded_at DESC, tot_invc_amt DESC,
        trans_code_id DESC, finance_payment_type_id DESC, repossession DESC, store_id DESC) AS rn,
      count(*) OVER (PARTITION BY order_id, source_id, invoice_date) AS versions FROM d)
SELECT order_id, source_id, invoice_date, tot_invc_amt, trans_code_id, finance_payment_type_id, repossession, store_id, loaded_at,
  CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
