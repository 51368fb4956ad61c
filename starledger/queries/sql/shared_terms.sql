-- Definitions that the checking statements share, written for plainness rather than speed (DuckDB).
WITH RECURSIVE
stars(star, slug) AS (VALUES (1, 'one_star'), (2, 'two_star'), (3, 'three_star'), (4, 'four_star'), (5, 'five_star')),
products AS (
    SELECT merchandise, min(url) AS url, split_part(min(url), 'ie=UTF8', 1) AS stem,
        CASE WHEN contains(min(url), '://') THEN regexp_extract(min(url), '://([^/]*)', 1) END AS host
    FROM product_catalog WHERE merchandise IS NOT NULL GROUP BY merchandise HAVING count(DISTINCT url) = 1
),
suffixes AS (
    SELECT star, page, 'ie=UTF8&reviewerType=all_reviews' || coalesce('&sortBy=recent&pageNumber=' || page, '')
        || '&filterByStar=' || slug AS suffix
    FROM (SELECT *, unnest([NULL, 1, 2, 3, 4, 5]) AS page FROM stars)
),
requests AS (
    SELECT merchandise, stem, request.star, request.page, stem || request.suffix AS url
    FROM (SELECT *, unnest((SELECT list(suffixes) FROM suffixes)) AS request FROM products)
),

-- Captures, and the one that counts for each url and date.
fetches AS (
    SELECT DISTINCT *, coalesce(contains(html, 'id="robot-check"'), false) AS is_blocked,
        CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^/]*)', 1) END AS host
    FROM captures
),
winners AS (
    SELECT * FROM fetches WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, snapshot_date ORDER BY fetched_at DESC, capture_id DESC) = 1
),
answers AS (SELECT r.*, w.snapshot_date, w.capture_id FROM requests r JOIN winners w USING (url)),

-- Markup: walk each page's tags with a stack of open elements. Only the common entities are decoded.
split_pages AS (
    SELECT capture_id, regexp_extract_all(source, '</?[a-zA-Z][^>]*>') AS tags,
        regexp_split_to_array(source, '</?[a-zA-Z][^>]*>') AS texts
    FROM (
        SELECT capture_id, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g') AS source
        FROM fetches WHERE html IS NOT NULL
    )
),
walk(capture_id, tag_no, ahead, stack) AS (
    SELECT capture_id, 0, [lower(regexp_extract(tag, '/?\w+')) FOR tag IN tags], []::VARCHAR[] FROM split_pages
    UNION ALL
    SELECT capture_id, tag_no + 1, ahead[2:], CASE
        WHEN ahead[1] IN ('br', 'hr', 'img', 'input', 'link', 'meta') THEN stack
        WHEN ahead[1] LIKE '/%' THEN stack[coalesce(list_position(stack, ahead[1][2:]), 0) + 1:]
        ELSE list_prepend(ahead[1], stack) END
    FROM walk WHERE len(ahead) > 0
),
start_tags AS (
    SELECT capture_id, tag_no, lower(regexp_extract(tag, '^<(\w+)', 1)) AS name,
        regexp_extract(tag, '\s(?i:data-hook)=["'']([^"'']*)', 1) AS hook,
        string_split(regexp_extract(tag, '\s(?i:class)=["'']([^"'']*)', 1), ' ') AS classes
    FROM (SELECT capture_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no FROM split_pages)
),
selected_tags AS (
    SELECT capture_id, tag_no, unnest([
        if(name = 'div' AND hook = 'cr-filter-info-review-rating-count', 'count_hook', NULL),
        if(name = 'div' AND classes = ['a-row', 'a-spacing-base', 'a-size-base'], 'count_class', NULL),
        if(name = 'div' AND hook = 'review', 'block', NULL),
        if(name = 'span' AND hook = 'review-date', 'date_text', NULL),
        if(name = 'span' AND list_contains(classes, 'a-profile-name'), 'customer', NULL),
        if(name = 'span' AND hook = 'review-body', 'comment', NULL),
        if(name = 'a' AND hook = 'review-title', 'title_a', NULL),
        if(name = 'span' AND hook = 'review-title', 'title_span', NULL)
    ]) AS field
    FROM start_tags
),
extents AS (
    SELECT s.capture_id, s.field, s.tag_no, coalesce(min(later.tag_no), 1000000000) AS end_no
    FROM selected_tags s
    JOIN walk own USING (capture_id, tag_no)
    LEFT JOIN walk later
        ON later.capture_id = s.capture_id AND later.tag_no > s.tag_no AND len(later.stack) < len(own.stack)
    WHERE s.field IS NOT NULL GROUP BY ALL
),
elements AS (
    SELECT extents.*, coalesce(array_to_string(texts[tag_no + 1:end_no], ''), '')
        .replace('&#x27;', '''').replace('&quot;', '"').replace('&nbsp;', chr(160))
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
        .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM extents JOIN split_pages USING (capture_id)
),
page_counts AS (
    SELECT capture_id,
        arg_min(text, tag_no) FILTER (field = 'count_hook') AS count_hook,
        arg_min(text, tag_no) FILTER (field = 'count_class') AS count_class,
        try_cast(regexp_extract(count_hook, '^([0-9,]+)(?:[\pZ\s]|$)', 1).replace(',', '') AS BIGINT) AS hook_number,
        try_cast(regexp_extract(count_class, '^([0-9,]+)(?:[\pZ\s]|$)', 1).replace(',', '') AS BIGINT) AS class_number,
        if(count_hook IS NULL, 0, hook_number) AS rating_count,
        CASE WHEN count_hook IS NULL THEN 'defaulted' WHEN hook_number IS NULL THEN 'bad_count' ELSE 'ok' END AS status
    FROM split_pages LEFT JOIN elements USING (capture_id) GROUP BY capture_id
),
blocks AS (
    SELECT b.capture_id, (row_number() OVER (PARTITION BY b.capture_id ORDER BY b.tag_no) - 1)::INT AS position,
        arg_min(e.text, e.tag_no) FILTER (e.field = 'date_text') AS date_text,
        arg_min(e.text, e.tag_no) FILTER (e.field = 'customer') AS customer,
        arg_min(e.text, e.tag_no) FILTER (e.field = 'comment') AS comment,
        arg_min(e.text, e.tag_no) FILTER (e.field = 'title_a') AS title_a,
        arg_min(e.text, e.tag_no) FILTER (e.field = 'title_span') AS title_span
    FROM extents b LEFT JOIN elements e ON e.capture_id = b.capture_id AND e.tag_no > b.tag_no AND e.tag_no < b.end_no
    WHERE b.field = 'block' GROUP BY b.capture_id, b.tag_no
),
page_reviews AS (
    SELECT capture_id, position,
        regexp_replace(date_text, '[\pZ\s]+', ' ', 'g').regexp_extract('(?:^| )on ([A-Za-z]+ \d{1,2}, \d{4})$', 1)
            .try_strptime('%B %d, %Y')::DATE AS review_date,
        coalesce(customer, 'NoneValue') AS customer, coalesce(comment, 'NoneValue') AS comment,
        coalesce(title_a, title_span, 'NoneValue') AS overall, if(review_date IS NULL, 'bad_date', 'ok') AS status
    FROM blocks
),
critical_pages AS (SELECT * FROM answers WHERE star <= 3 AND page IS NOT NULL),
sightings AS (
    SELECT merchandise, snapshot_date, page, star AS rating, page_reviews.*
    FROM critical_pages JOIN page_reviews USING (capture_id)
),
captured_counts AS (
    SELECT merchandise, snapshot_date, star, capture_id, rating_count, status
    FROM answers JOIN page_counts USING (capture_id) WHERE page IS NULL
),

-- The rating history per run, and per day for counts of any status and for printed counts only.
history_rows AS (SELECT DISTINCT * FROM rating_history),
runs AS (
    SELECT merchandise, snapshot_date, run_seq,
        max(rating_count) FILTER (star = 1) AS star_1, max(rating_count) FILTER (star = 2) AS star_2,
        max(rating_count) FILTER (star = 3) AS star_3, max(rating_count) FILTER (star = 4) AS star_4,
        max(rating_count) FILTER (star = 5) AS star_5,
        count(*) FILTER (rating_count >= 0) = 5 AS is_complete, bool_and(status = 'ok') AS is_printed,
        if(count(rating_count) = 5, sum(rating_count), NULL)::BIGINT AS total,
        sum(star * rating_count::HUGEINT) AS points,
        (sign(points) * sign(total) * ((2000 * abs(points) + abs(total)) // nullif(2 * abs(total), 0)))::BIGINT
            AS thousandths,
        thousandths / 1000 AS average,
        printf('%.3f', points::DOUBLE / nullif(total, 0))::DOUBLE AS average_float
    FROM history_rows WHERE star BETWEEN 1 AND 5 GROUP BY merchandise, snapshot_date, run_seq
),
daily AS (
    SELECT * FROM runs WHERE is_complete
    QUALIFY run_seq = max(run_seq) OVER (PARTITION BY merchandise, snapshot_date)
),
printed_daily AS (
    SELECT * FROM runs WHERE is_complete AND is_printed
    QUALIFY run_seq = max(run_seq) OVER (PARTITION BY merchandise, snapshot_date)
),

-- The old workbook.
sheet_cells AS (
    SELECT *, regexp_extract(cell, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS token
    FROM (SELECT merchandise, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no FROM rating_sheets)
    WHERE column_no BETWEEN 2 AND 405
),
sheet_headers AS (
    SELECT *, try_cast(regexp_extract(token, '^\d{4}(?:/\d\d?/|-\d\d?-)\d\d?$').replace('/', '-') AS DATE) AS snapshot_date
    FROM sheet_cells WHERE row_no = 1
),
sheet_rows AS (
    SELECT merchandise, column_no::BIGINT AS run_seq, c.row_no - 1 AS star, snapshot_date,
        try_cast(c.token.replace(',', '').regexp_extract('^\d+$') AS BIGINT) AS rating_count,
        if(rating_count IS NULL, 'bad_count', 'ok') AS status
    FROM sheet_cells c JOIN sheet_headers USING (merchandise, column_no)
    WHERE c.row_no BETWEEN 2 AND 6 AND c.token <> '' AND snapshot_date IS NOT NULL
),

-- The stored reviews: as distinct rows, as distinct reviews, and those that name a person.
review_rows AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(coalesce(nullif(comment, 'NoneValue'), ''), '\pL+')] AS words
    FROM (SELECT DISTINCT * FROM reviews)
),
unique_reviews AS (SELECT DISTINCT merchandise, review_date, customer, rating, comment, overall, words FROM review_rows),
signed_reviews AS (SELECT * FROM unique_reviews WHERE customer NOT IN ('', 'NoneValue', 'Shop Customer'))
