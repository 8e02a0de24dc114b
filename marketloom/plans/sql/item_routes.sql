-- Item rows with a listed order, seller and customer. The distance is null without both centres.
SELECT
    *,
    2 * 6371.0088 * asin(sqrt(CASE WHEN h > 1 THEN 1 WHEN h < 0 THEN 0 ELSE h END)) AS distance_km
FROM (
    SELECT
        o.*,
        seller_id,
        seller_state,
        customer_state,
        freight_value,
        sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2 AS h
    FROM order_items
    JOIN $order_days o USING (order_id)
    JOIN sellers USING (seller_id)
    JOIN customers USING (customer_id)
    LEFT JOIN $zip_centroids a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN $zip_centroids b ON b.zip_code_prefix = customer_zip_code_prefix
)
