SELECT merchandise, snapshot_date, average, moving_7,
    CASE WHEN days < 2 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_28
FROM (
    SELECT d.merchandise, d.snapshot_date, d.average, count(*) AS days,
        avg(p.average) FILTER (d.snapshot_date - p.snapshot_date <= 6) AS moving_7,
        regr_slope(p.average, p.snapshot_date - d.snapshot_date) AS slope
    FROM daily d JOIN daily p ON d.merchandise = p.merchandise AND d.snapshot_date - p.snapshot_date BETWEEN 0 AND 27
    WHERE d.average IS NOT NULL AND p.average IS NOT NULL GROUP BY d.merchandise, d.snapshot_date, d.average
)
