SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM po_lines WHERE finalized = 1) AS finalized_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM po_lines WHERE finalized = 0) AS open_zero_flag_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM po_lines WHERE received_qty > 0 AND finalized = 0) AS received_open,
  (SELECT CAST(count(*) AS BIGINT) FROM inventory_items WHERE on_order = 1) AS placeholder_items
