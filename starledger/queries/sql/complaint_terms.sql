WITH counts AS (
    SELECT merchandise, word, count(*) AS mentions, count(*) OVER (PARTITION BY word) AS spread
    FROM (SELECT merchandise, unnest(list_distinct(words)) AS word FROM unique_reviews) GROUP BY merchandise, word
), scored AS (SELECT *, mentions * ln((SELECT count(DISTINCT merchandise) FROM counts) / spread) AS score FROM counts)
SELECT merchandise, row_number() OVER (PARTITION BY merchandise ORDER BY round(score, 6) DESC, word)::INT AS place,
    word, mentions, score
FROM scored WHERE mentions >= 2 AND score > 0 QUALIFY place <= 10
