WITH counts AS (
    SELECT merchandise, snapshot_date, arg_max(rating_count, run_seq) AS ones FROM rating_history
    WHERE star = 1 AND status = 'ok' AND rating_count IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT d.merchandise, d.snapshot_date, (d.ones - p.ones)::HUGEINT AS gain
    FROM counts d JOIN counts p ON d.merchandise = p.merchandise AND d.snapshot_date = p.snapshot_date + 1
)
SELECT d.merchandise, d.snapshot_date, d.gain::BIGINT AS gain, count(*)::INT AS baseline_days,
    avg(p.gain) AS baseline_mean, stddev_pop(p.gain) AS baseline_sd
FROM gains d JOIN gains p ON d.merchandise = p.merchandise AND d.snapshot_date - p.snapshot_date BETWEEN 1 AND 28
WHERE d.gain >= 5 GROUP BY d.merchandise, d.snapshot_date, d.gain
HAVING count(*) >= 7 AND count(*) * d.gain > sum(p.gain)
    AND (count(*) * d.gain - sum(p.gain)) * (count(*) * d.gain - sum(p.gain))
        > 9 * (count(*) * sum(p.gain * p.gain) - sum(p.gain) * sum(p.gain))
