SELECT line_id, order_id, placeholder_id, finalized, ordered_qty, received_qty, job_number, dimension
FROM po_lines WHERE received_qty > 0 AND finalized = 0
