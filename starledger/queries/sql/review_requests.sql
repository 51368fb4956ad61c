SELECT merchandise, 1 AS run_mode, 3 * (page - 1) + star AS request_no, star, page, url
FROM requests WHERE page IS NOT NULL AND star <= 3
