SELECT finalized, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) - count(placeholder_id) AS BIGINT) AS null_links, CAST(count(placeholder_id) AS BIGINT) AS with_links
FROM po_lines GROUP BY finalized
