WITH calendar AS (
    SELECT merchandise, (SELECT max(snapshot_date) FROM rating_history) AS last_day,
        unnest(generate_series(min(snapshot_date), (SELECT max(snapshot_date) FROM rating_history), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM rating_history GROUP BY merchandise
), missing AS (
    SELECT *, snapshot_date - row_number() OVER (PARTITION BY merchandise ORDER BY snapshot_date)::INT AS island
    FROM calendar ANTI JOIN daily USING (merchandise, snapshot_date)
    LEFT JOIN (SELECT DISTINCT merchandise, snapshot_date, true AS attempted FROM rating_history)
        USING (merchandise, snapshot_date)
)
SELECT merchandise, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS days,
    count(attempted)::INT AS attempted_days, bool_or(snapshot_date = last_day) AS is_open
FROM missing GROUP BY merchandise, island
