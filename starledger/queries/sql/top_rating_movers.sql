WITH moves AS (
    SELECT merchandise, first(average ORDER BY snapshot_date) AS old_average, last(average ORDER BY snapshot_date) AS new_average,
        round(new_average - old_average, 3) AS average_change, if(average_change > 0, 'up', 'down') AS direction
    FROM printed_daily WHERE snapshot_date >= (SELECT max(snapshot_date) - 28 FROM rating_history)
    GROUP BY merchandise HAVING arg_min(total, snapshot_date) >= 50 AND arg_max(total, snapshot_date) >= 50
)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY abs(average_change) DESC, merchandise)::INT AS place,
    merchandise, old_average, new_average, average_change
FROM moves WHERE average_change <> 0 QUALIFY place <= 20
