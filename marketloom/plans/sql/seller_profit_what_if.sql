WITH steps AS (
    SELECT
        *,
        coalesce(sum(profit) OVER (ORDER BY k ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
            AS remaining
    FROM (
        SELECT row_number() OVER (ORDER BY profit, seller_id) AS k, * FROM $seller_profits
        UNION ALL
        SELECT 0, NULL, NULL
    )
)
SELECT
    k,
    seller_id AS removed_seller_id,
    profit::DOUBLE AS removed_profit,
    remaining::DOUBLE AS remaining_profit,
    row_number() OVER (ORDER BY remaining DESC, k) = 1 AS is_best
FROM steps
