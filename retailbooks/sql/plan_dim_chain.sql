SELECT i.order_id, i.source_id, i.invoice_date, i.tot_invc_amt, i.finance_payment_type_id, i.loaded_at,
  f.plan_id, f.group_id, g.group_name
FROM invoice_headers i
LEFT JOIN finance_plans f ON i.finance_payment_type_id = f.plan_id
LEFT JOIN plan_groups g ON f.group_id = g.group_id
WHERE i.trans_code_id = '0'
