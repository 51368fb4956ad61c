WITH aged AS (SELECT words, (SELECT max(review_date) FROM reviews) - review_date AS age FROM unique_reviews),
counts AS (
    SELECT word, count(*) FILTER (age <= 27) AS recent_count, count(*) FILTER (age BETWEEN 28 AND 111) AS earlier_count,
        (recent_count + 1) * (SELECT count(*) + 1 FROM aged WHERE age BETWEEN 28 AND 111) AS gained,
        (earlier_count + 1) * (SELECT count(*) + 1 FROM aged WHERE age <= 27) AS expected
    FROM (SELECT age, unnest(list_distinct(words)) AS word FROM aged) GROUP BY word
)
SELECT word, recent_count, earlier_count, gained / expected AS lift
FROM counts WHERE recent_count >= 5 AND gained >= 2 * expected
