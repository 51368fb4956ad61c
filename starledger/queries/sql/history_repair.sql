SELECT bad.merchandise, bad.snapshot_date, bad.run_seq, bad.star, bad.status, bad.rating_count,
    good.rating_count AS repaired_count, good.snapshot_date AS source_date,
    coalesce(bad.rating_count = 0 AND good.rating_count > 0, false) AS false_zero
FROM (SELECT * FROM history_rows WHERE status <> 'ok' OR rating_count IS NULL) bad
LEFT JOIN (SELECT * FROM history_rows WHERE status = 'ok' AND rating_count IS NOT NULL) good
    ON good.merchandise = bad.merchandise AND good.star = bad.star AND good.snapshot_date >= bad.snapshot_date - 7
    AND (good.snapshot_date, good.run_seq) < (bad.snapshot_date, bad.run_seq)
QUALIFY row_number() OVER (
    PARTITION BY bad.merchandise, bad.snapshot_date, bad.run_seq, bad.star ORDER BY good.snapshot_date DESC, good.run_seq DESC
) = 1
