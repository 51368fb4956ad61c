WITH loads AS (SELECT DISTINCT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS load_no FROM winners),
loaded AS (
    SELECT url, snapshot_date, load_no, capture_id, strlen(html) AS html_bytes,
        html <> '' AND NOT is_blocked AND url IN (SELECT url FROM requests) AS is_good
    FROM winners JOIN loads USING (snapshot_date)
), after_each_load AS (
    SELECT p.*, l.snapshot_date AS load_date, CASE
        WHEN p.load_no > l.load_no - 2 THEN 'recent'
        WHEN p.load_no = max(p.load_no) FILTER (is_good) OVER (PARTITION BY url, l.load_no) THEN 'last_good'
        ELSE 'expired' END AS state
    FROM loaded p JOIN loads l ON l.load_no >= p.load_no
)
SELECT url, snapshot_date, capture_id, html_bytes, arg_max(state, load_date) AS verdict,
    min(load_date) FILTER (state = 'expired') AS expired_on
FROM after_each_load GROUP BY ALL
