SELECT merchandise, run_mode,
    row_number() OVER (PARTITION BY merchandise, run_mode ORDER BY page, star)::INT AS request_no, star, page, url
FROM (
    SELECT 0 AS run_mode, * FROM requests WHERE page IS NULL
    UNION ALL SELECT 1, * FROM requests WHERE page <= 3 AND star <= 3
    UNION ALL SELECT 2, * FROM requests WHERE page <= 3
)
