WITH steps AS (
    SELECT *, coalesce(average < lag(average) OVER (PARTITION BY merchandise ORDER BY snapshot_date), false) AS fell
    FROM printed_daily WHERE average IS NOT NULL
)
SELECT merchandise, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) FILTER (fell)::INT AS falls,
    arg_min(average, snapshot_date) AS start_average, arg_max(average, snapshot_date) AS end_average
FROM (SELECT *, count(*) FILTER (NOT fell) OVER (PARTITION BY merchandise ORDER BY snapshot_date) AS streak FROM steps)
GROUP BY merchandise, streak HAVING falls >= 3
