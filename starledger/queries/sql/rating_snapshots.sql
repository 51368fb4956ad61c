SELECT merchandise, snapshot_date, run_seq, star_1, star_2, star_3, star_4, star_5, total, average, average_float FROM runs
