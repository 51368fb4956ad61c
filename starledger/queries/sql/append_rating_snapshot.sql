SELECT * FROM rating_history
UNION ALL
SELECT merchandise, DATE '2024-03-07', (SELECT coalesce(max(run_seq), 0) + 1 FROM rating_history), star, rating_count,
    coalesce(status, 'no_capture')
FROM requests LEFT JOIN (SELECT * FROM captured_counts WHERE snapshot_date = DATE '2024-03-07') USING (merchandise, star)
WHERE page IS NULL
