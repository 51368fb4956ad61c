SELECT merchandise, snapshot_date, run_seq, total FROM runs
