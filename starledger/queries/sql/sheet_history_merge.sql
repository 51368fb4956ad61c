WITH stored AS (
    SELECT merchandise, snapshot_date, star, arg_max(rating_count, run_seq) AS in_history
    FROM history_rows WHERE rating_count IS NOT NULL AND star BETWEEN 1 AND 5 GROUP BY ALL
), imported AS (
    SELECT merchandise, snapshot_date, star, arg_max(rating_count, run_seq) AS in_sheet
    FROM sheet_rows WHERE rating_count IS NOT NULL GROUP BY ALL
)
SELECT merchandise, snapshot_date, star, coalesce(in_history, in_sheet) AS rating_count,
    if(in_history IS NULL, 'sheet', 'history') AS source, if(in_history <> in_sheet, in_sheet, NULL) AS overruled_count
FROM stored FULL JOIN imported USING (merchandise, snapshot_date, star)
