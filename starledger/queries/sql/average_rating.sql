SELECT merchandise, snapshot_date, run_seq, average FROM runs
