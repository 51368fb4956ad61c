SELECT merchandise, column_no::INT AS column_no, cell AS header, token AS label, snapshot_date
FROM sheet_headers WHERE cell IS NOT NULL
