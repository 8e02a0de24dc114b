-- Each review's first row in export order.
SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_idx) = 1
