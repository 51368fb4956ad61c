SELECT merchandise, word, count(*) AS review_count, min(review_date) AS first_date, max(review_date) AS last_date
FROM (SELECT *, unnest(['fire', 'smoke', 'sparks', 'burn', 'shock', 'melted']) AS word FROM unique_reviews)
WHERE list_contains(words, word) OR list_contains([lower(run) FOR run IN regexp_extract_all(overall, '\pL+')], word)
GROUP BY merchandise, word
