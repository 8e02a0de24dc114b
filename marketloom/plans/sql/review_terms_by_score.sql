WITH texts AS (
    SELECT review_id, review_score, unnest([review_comment_title, review_comment_message]) AS text
    FROM $original_reviews
    WHERE review_score BETWEEN 1 AND 5
)
SELECT
    term,
    count(*) AS review_count,
    count(*) FILTER (review_score = 1) AS one_star,
    count(*) FILTER (review_score = 5) AS five_star,
    avg(review_score) AS mean_review_score
FROM (
    SELECT DISTINCT
        review_id,
        review_score,
        unnest(regexp_extract_all(lower(nfc_normalize(text)), '\pL+')) AS term
    FROM texts
)
GROUP BY term
