SELECT merchandise, snapshot_date, run_seq, average_float FROM runs
