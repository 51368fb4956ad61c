SELECT merchandise, snapshot_date, run_seq, unnest([1, 2, 3, 4, 5, 6, 7]) AS line,
    unnest(['star_1', 'star_2', 'star_3', 'star_4', 'star_5', 'total', 'average']) AS metric,
    unnest([star_1, star_2, star_3, star_4, star_5, total, average]::DOUBLE[]) AS value
FROM runs
