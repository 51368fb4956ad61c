SELECT trim(regexp_replace(lower(comment), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS wording,
    count(DISTINCT customer) AS reviewers, count(DISTINCT merchandise) AS products,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM signed_reviews WHERE length(wording) >= 60 GROUP BY wording HAVING reviewers >= 3
