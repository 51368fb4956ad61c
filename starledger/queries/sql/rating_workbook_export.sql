-- For workbooks in which no name needs a second sheet.
WITH old AS (SELECT * FROM rating_sheets WHERE row_no BETWEEN 1 AND 8),
names AS (
    SELECT merchandise, (SELECT max(len(cells)) FROM old WHERE old.merchandise = n.merchandise) AS width
    FROM (SELECT merchandise FROM old UNION SELECT merchandise FROM runs UNION SELECT merchandise FROM products) n
), placed AS (
    SELECT *, (coalesce(width, 2) + row_number() OVER (PARTITION BY merchandise ORDER BY snapshot_date, run_seq) - 1)::INT AS n,
        if(n < 702, '', chr(64 + (n // 26 - 1) // 26)) || if(n < 26, '', chr(65 + (n // 26 - 1) % 26)) || chr(65 + n % 26)
            AS letters,
        letters || '2:' || letters || '6' AS span
    FROM runs JOIN names USING (merchandise)
), added AS (
    SELECT merchandise, list([
        strftime(snapshot_date, '%Y/%-m/%-d'), star_1::TEXT, star_2::TEXT, star_3::TEXT, star_4::TEXT, star_5::TEXT,
        '=SUM(' || span || ')', '=ROUND(SUMPRODUCT(' || span || ',$B$2:$B$6)/SUM(' || span || '),3)'
    ] ORDER BY n) AS new_columns
    FROM placed GROUP BY merchandise
)
SELECT merchandise, 1 AS sheet_no, row_no, list_concat(
    if(width IS NULL, [NULL, ['Stars', '1', '2', '3', '4', '5', 'Total', 'Average'][row_no]],
        list_resize(coalesce(cells, []), coalesce(width, 0))),
    [new_column[row_no] FOR new_column IN coalesce(new_columns, [])]
) AS cells
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS row_no FROM names)
LEFT JOIN old USING (merchandise, row_no) LEFT JOIN added USING (merchandise)
