WITH sold AS (
    SELECT ProductID, count(*) AS items, sum(Quantity)::BIGINT AS quantity,
           max(OrderDate)::DATE AS last_sold
    FROM {{exported_items}}
    GROUP BY ALL
), listed AS (
    SELECT ProductID, max(Price) AS Price
    FROM {{exported_catalogue}} WHERE ProductID IS NOT NULL GROUP BY ALL
)
SELECT ProductID, if(ProductID IS NULL, 'no_id', 'unlisted') AS status, items, quantity, last_sold
FROM sold ANTI JOIN listed USING (ProductID)
UNION ALL
SELECT ProductID, 'unpriced', items, quantity, last_sold
FROM sold JOIN listed USING (ProductID)
WHERE Price IS NULL
UNION ALL
SELECT ProductID, 'unsold', 0, 0, NULL FROM listed ANTI JOIN sold USING (ProductID)
