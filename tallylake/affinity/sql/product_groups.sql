WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS ProductID, unnest([product_b, product_a]) AS neighbour
    FROM {{product_pairs}}
    WHERE orders_both * 10 >= orders_a AND orders_both * 10 >= orders_b
), reached AS (
    SELECT DISTINCT ProductID, ProductID AS origin FROM {{ordered_products}}
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (ProductID) WHERE origin < neighbour
)
SELECT ProductID, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY ProductID
