WITH checked AS (
    SELECT *, if(regexp_full_match(page_depth, '[0-9]+'), try_cast(page_depth AS INT), NULL) AS depth,
        CASE WHEN coalesce(run_mode, '') NOT IN ('0', '1', '2') THEN 'bad_mode'
            WHEN run_mode = '0' OR depth BETWEEN 1 AND 5 THEN 'done' ELSE 'bad_depth' END AS outcome
    FROM run_requests
), appended AS (
    SELECT run_seq, 5 * (SELECT count(*) FROM products) - (
        SELECT count(*) FROM history_rows h SEMI JOIN products USING (merchandise)
        WHERE h.run_seq = c.run_seq AND h.snapshot_date = c.snapshot_date AND h.star BETWEEN 1 AND 5
    ) AS added
    FROM checked c WHERE outcome = 'done' AND run_mode <> '1'
), refreshes AS (
    SELECT run_seq, merchandise, count(position) AS written
    FROM checked JOIN critical_pages USING (snapshot_date) LEFT JOIN blocks USING (capture_id)
    WHERE outcome = 'done' AND run_mode <> '0' AND page <= depth
    GROUP BY run_seq, merchandise, depth HAVING count(DISTINCT capture_id) = 3 * depth
)
SELECT run_seq, outcome, coalesce(added, 0) AS history_rows, count(merchandise) AS products_refreshed,
    coalesce(sum(written), 0)::BIGINT AS review_rows
FROM checked LEFT JOIN appended USING (run_seq) LEFT JOIN refreshes USING (run_seq) GROUP BY ALL
