SELECT snapshot_date, count(DISTINCT merchandise) AS products,
    (SELECT count(*) FROM daily WHERE daily.snapshot_date = h.snapshot_date) AS usable_products,
    count(*) FILTER (counted = 'ok') AS ok_rows, count(*) FILTER (counted = 'defaulted') AS defaulted_rows,
    count(*) FILTER (counted = 'bad_count') AS bad_count_rows,
    count(*) FILTER (counted = 'no_capture') AS no_capture_rows
FROM (SELECT *, if(star BETWEEN 1 AND 5, status, NULL) AS counted FROM history_rows) h GROUP BY snapshot_date
