SELECT merchandise, run_seq, star, snapshot_date, rating_count, status FROM sheet_rows
