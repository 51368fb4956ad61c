SELECT merchandise, 2 AS run_mode, 5 * (page - 1) + star AS request_no, star, page, url FROM requests WHERE page IS NOT NULL
