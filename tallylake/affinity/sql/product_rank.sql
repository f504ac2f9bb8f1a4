WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS ProductID, unnest([product_b, product_a]) AS neighbour,
           orders_both
    FROM {{product_pairs}}
), shares AS MATERIALIZED (
    SELECT *, orders_both / sum(orders_both) OVER (PARTITION BY ProductID) AS share,
           count(DISTINCT ProductID) OVER () AS n
    FROM links
), scores AS (
    SELECT 0 AS iteration, ProductID, count(*) AS neighbours, 1 / max(n) AS score
    FROM shares GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), 0.15 / max(n) + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (ProductID)
    WHERE iteration < 20
    GROUP BY ALL
)
SELECT ProductID, neighbours, score FROM scores WHERE iteration = 20
