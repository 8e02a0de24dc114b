SELECT
    product_id,
    name_length,
    description_length,
    photos_qty,
    product_category_name_english AS category,
    CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g / 1000 END AS product_mass_kg,
    CASE WHEN NOT isnan(volume) THEN volume / 1000 END AS volume_litres
FROM (SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume FROM products)
LEFT JOIN product_category_name_translation USING (product_category_name)
