SELECT DISTINCT merchandise, snapshot_date, run_seq, strftime(snapshot_date, '%Y/%-m/%-d') AS label FROM rating_history
