SELECT merchandise, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS snapshots,
    first(average ORDER BY snapshot_date) AS first_average, last(average ORDER BY snapshot_date) AS last_average,
    min(average) AS low_average, max(average) AS high_average, last(total ORDER BY snapshot_date) AS last_total
FROM daily GROUP BY merchandise, week_start
