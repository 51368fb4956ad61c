WITH texts AS (SELECT * FROM review_rows WHERE len(words) > 0),
terms AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (SELECT unnest(['battery charge', 'leaks water', 'refund warranty seller']) AS search_text)
), postings AS (
    SELECT merchandise, page, rating, position, word, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT *, len(words) AS size, unnest(words) AS word FROM texts)
    GROUP BY merchandise, page, rating, position, word, size
), scored AS (
    SELECT search_text, merchandise, page, rating, position,
        sum(ln(1 + ((SELECT count(*) FROM texts) - d + 0.5) / (d + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM postings JOIN terms USING (word) GROUP BY search_text, merchandise, page, rating, position
)
SELECT search_text,
    row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, merchandise, page, rating, position)::INT AS place,
    merchandise, page, rating, position, score
FROM scored QUALIFY place <= 20
