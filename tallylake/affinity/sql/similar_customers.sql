WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY CustomerID) AS size
    FROM (SELECT DISTINCT CustomerID, ProductID FROM {{exported_items}})
    WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL
    QUALIFY size >= 10
)
SELECT a.CustomerID AS customer_a, b.CustomerID AS customer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM ranges AS a JOIN ranges AS b ON a.ProductID = b.ProductID AND a.CustomerID < b.CustomerID
GROUP BY a.CustomerID, b.CustomerID, a.size, b.size
HAVING similarity >= 0.5
