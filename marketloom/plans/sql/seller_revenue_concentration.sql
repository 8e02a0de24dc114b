SELECT
    seller_id,
    sales::DOUBLE AS revenue,
    row_number() OVER ranking AS seller_rank,
    row_number() OVER ranking / count(*) OVER () AS seller_share,
    (sum(sales) OVER ranking)::DOUBLE AS cumulative_revenue,
    sum(sales) OVER ranking / nullif(sum(sales) OVER (), 0) AS cumulative_share
FROM (SELECT seller_id, coalesce(sum(price), 0) AS sales FROM $seller_items GROUP BY seller_id)
WINDOW ranking AS (ORDER BY sales DESC, seller_id)
