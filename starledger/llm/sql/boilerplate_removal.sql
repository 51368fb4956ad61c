WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS wording
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT wording, wording <> '' AND count(DISTINCT source) >= 10 AS is_boilerplate FROM lines GROUP BY wording
)
SELECT doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '')) AS text,
    count(line) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (wording) GROUP BY doc_id
