SELECT CAST(count(*) AS BIGINT) AS lines, CAST(sum(ordered_qty) AS DECIMAL(28,4)) AS ordered_total,
       CAST(sum(received_qty) AS DECIMAL(28,4)) AS received_total
FROM po_lines WHERE received_qty > 0 AND finalized = 0
