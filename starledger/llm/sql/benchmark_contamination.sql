WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT list(DISTINCT least(len(words), 10)) AS in_use FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS wording
    FROM (SELECT *, unnest(if(is_item, [least(len(words), 10)], (SELECT in_use FROM widths))) AS width FROM texts)
), found AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.start, d.start + d.width))))) AS n_hit,
        list_sort(list_distinct(list(i.id::TEXT))) AS items
    FROM runs d JOIN runs i USING (wording) WHERE i.is_item AND NOT d.is_item GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
