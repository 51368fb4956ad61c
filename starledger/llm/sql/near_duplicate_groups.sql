-- This compares all pairs that share a shingle, so it suits a few thousand documents.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])) AS shingles
    FROM texts
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT links.doc_id, reached FROM reach JOIN links ON links.other = reach.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
