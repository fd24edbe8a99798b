SELECT finalized, CASE WHEN finalized = 1 THEN 'Finalized' ELSE 'Not Finalized' END AS label,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(received_qty) AS DECIMAL(28,4)) AS received_total
FROM po_lines GROUP BY finalized
