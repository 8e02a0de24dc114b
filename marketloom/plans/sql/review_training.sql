SELECT * FROM $review_categories LEFT JOIN $review_length USING (review_id)
