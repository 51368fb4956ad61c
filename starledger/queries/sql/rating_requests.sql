SELECT merchandise, 0 AS run_mode, star AS request_no, star, page, url FROM requests WHERE page IS NULL
