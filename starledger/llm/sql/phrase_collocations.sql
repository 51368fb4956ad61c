WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), phrases AS (
    SELECT lang, words, count(*) AS uses FROM (
        SELECT lang, unnest(flatten([
            [words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)] FOR size IN [1, 2, 3, 4]
        ])) AS words FROM pieces
    ) GROUP BY ALL HAVING count(*) >= 30
), held AS (
    SELECT lang, uses, unnest(flatten([
        [words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)] FOR size IN range(2, len(words))
    ])) AS words FROM phrases
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM phrases p
    WHERE NOT EXISTS (FROM held h WHERE h.lang = p.lang AND h.words = p.words AND 100 * h.uses >= 80 * p.uses)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.uses AS a, head.uses AS l, rest.uses AS r,
        (2000000 * c.uses::HUGEINT // (head.uses + rest.uses))::BIGINT AS score
    FROM cuts c
    JOIN phrases head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN phrases rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) USING (lang)
QUALIFY rank <= 2000
