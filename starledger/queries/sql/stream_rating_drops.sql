SELECT d.merchandise, d.snapshot_date, d.total, d.average, max(p.average) AS peak_average
FROM printed_daily d
JOIN printed_daily p ON d.merchandise = p.merchandise AND d.snapshot_date - p.snapshot_date BETWEEN 1 AND 7
GROUP BY d.merchandise, d.snapshot_date, d.total, d.average, d.thousandths HAVING max(p.thousandths) - d.thousandths >= 50
