WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY ProductID) AS orders FROM {{ordered_products}}
), pairs AS (
    SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders_both,
           a.orders AS orders_a, b.orders AS orders_b
    FROM held AS a JOIN held AS b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
    GROUP BY ALL
)
SELECT *, orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
       orders_both * (SELECT count(DISTINCT OrderID) FROM held) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_both >= 3
