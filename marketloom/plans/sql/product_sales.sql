SELECT * REPLACE (n_orders * mean_price AS total_revenue) FROM $product_sales_corrected
