WITH ranked AS (
    SELECT ProductID, total, row_number() OVER best_first AS rank,
           sum(total) OVER best_first AS so_far,
           sum(total) OVER () AS overall
    FROM (SELECT ProductID, sum(earned) AS total FROM {{product_months}} GROUP BY ALL)
    WHERE total > 0
    WINDOW best_first AS (ORDER BY total DESC, ProductID)
)
SELECT ProductID, total::DOUBLE AS revenue, rank, so_far::DOUBLE / overall AS cumulative_share,
       CASE WHEN (so_far - total) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total) * 100 < overall * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
