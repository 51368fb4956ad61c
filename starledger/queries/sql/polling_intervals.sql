WITH blocked AS (
    SELECT zero.merchandise, zero.snapshot_date, zero.run_seq, zero.star
    FROM history_rows zero JOIN history_rows good USING (merchandise, star)
    WHERE zero.status <> 'ok' AND zero.rating_count = 0 AND good.status = 'ok' AND good.rating_count IS NOT NULL
        AND good.snapshot_date >= zero.snapshot_date - 7
        AND (good.snapshot_date, good.run_seq) < (zero.snapshot_date, zero.run_seq)
    GROUP BY ALL HAVING arg_max(good.rating_count, (good.snapshot_date, good.run_seq)) > 0
), recent AS (
    SELECT merchandise, snapshot_date, [star_1, star_2, star_3, star_4, star_5] AS counts
    FROM runs ANTI JOIN blocked USING (merchandise, snapshot_date, run_seq)
    WHERE is_complete AND snapshot_date >= (SELECT max(snapshot_date) - 28 FROM rating_history)
    QUALIFY run_seq = max(run_seq) OVER (PARTITION BY merchandise, snapshot_date)
)
SELECT d.merchandise, count(*) AS steps, count(*) FILTER (d.counts <> p.counts) AS changes,
    sum(d.snapshot_date - p.snapshot_date)::INT AS days,
    ln((steps + 0.5)::DOUBLE / (steps - changes + 0.5)) * steps / days AS changes_per_day,
    greatest(1, least(floor(1 / nullif(changes_per_day, 0)), days, 14))::INT AS interval_days
FROM recent d ASOF JOIN recent p ON d.merchandise = p.merchandise AND d.snapshot_date > p.snapshot_date
GROUP BY d.merchandise
