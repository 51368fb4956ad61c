WITH shown AS (SELECT * FROM runs QUALIFY run_seq = max(run_seq) OVER (PARTITION BY merchandise, snapshot_date)),
lines AS (
    SELECT merchandise, unnest([1, 2, 3, 4, 5, 6, 7]) AS line,
        unnest(['star_1', 'star_2', 'star_3', 'star_4', 'star_5', 'total', 'average']) AS metric
    FROM (SELECT merchandise FROM products UNION SELECT merchandise FROM runs)
)
SELECT merchandise, line, metric,
    coalesce(list(strftime(snapshot_date, '%Y/%-m/%-d') ORDER BY snapshot_date) FILTER (run_seq IS NOT NULL), []) AS labels,
    coalesce(list([star_1, star_2, star_3, star_4, star_5, total, average][line]::DOUBLE ORDER BY snapshot_date)
        FILTER (run_seq IS NOT NULL), []) AS cells
FROM lines LEFT JOIN shown USING (merchandise) GROUP BY merchandise, line, metric
