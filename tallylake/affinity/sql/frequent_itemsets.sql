WITH RECURSIVE held AS MATERIALIZED {{ordered_products}},
totals AS (
    SELECT count(DISTINCT OrderID) AS total FROM held
), grown AS (
    SELECT OrderID, [ProductID] AS ids FROM held
    UNION ALL
    SELECT OrderID, list_append(grown.ids, ProductID)
    FROM grown JOIN held USING (OrderID)
    WHERE ProductID > grown.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown.ids, ProductID)
                >= (SELECT greatest(10, total / 1000) FROM totals)
)
SELECT array_to_string(ids, ',') AS itemset, len(ids) AS size, count(*) AS orders,
       count(*) / (FROM totals) AS support
FROM grown
WHERE len(ids) > 1
GROUP BY ids
