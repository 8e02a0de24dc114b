WITH sales AS (
    SELECT
        seller_id,
        price,
        order_purchase_timestamp AS bought,
        lag(bought) OVER (PARTITION BY seller_id ORDER BY bought) AS previous
    FROM $seller_items
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    seller_id,
    min(bought) AS spell_start,
    max(bought) AS spell_end,
    count(*) AS item_rows,
    coalesce(sum(price), 0)::DOUBLE AS revenue
FROM (
    SELECT
        *,
        count(*) FILTER (bought > previous + INTERVAL 30 DAYS)
            OVER (PARTITION BY seller_id ORDER BY bought) AS spell
    FROM sales
)
GROUP BY seller_id, spell
