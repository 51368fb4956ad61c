WITH per_page AS (
    SELECT capture_id, count(*) AS shown, count(*) - count(review_date) AS undated, count(*) - count(b.comment) AS bare
    FROM blocks b JOIN page_reviews USING (capture_id, position) GROUP BY capture_id
)
SELECT host, snapshot_date, count(*) AS page_count,
    count(*) - count(count_hook) AS no_hook, count(*) - count(count_class) AS no_class,
    count(count_hook) - count(hook_number) AS unreadable, count(*) FILTER (hook_number <> class_number) AS disagreeing,
    coalesce(sum(shown), 0)::BIGINT AS review_blocks, coalesce(sum(undated), 0)::BIGINT AS bad_dates,
    coalesce(sum(bare), 0)::BIGINT AS no_comment
FROM fetches JOIN page_counts USING (capture_id) LEFT JOIN per_page USING (capture_id)
WHERE NOT is_blocked GROUP BY host, snapshot_date
