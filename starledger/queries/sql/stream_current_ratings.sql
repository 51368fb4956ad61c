SELECT merchandise, snapshot_date, run_seq, star_1, star_2, star_3, star_4, star_5, total, average
FROM daily QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY merchandise)
