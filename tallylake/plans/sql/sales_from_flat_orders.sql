WITH lines AS (
    SELECT o_orderdate::DATE AS date,
           coalesce(try_cast(trunc(l_quantity) AS BIGINT), 0) AS Quantity,
           Quantity::DECIMAL(20, 0)
               * coalesce(try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 4)), 0) AS Revenue
    FROM orders
    JOIN lineitem ON l_orderkey = o_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    WHERE o_orderdate IS NOT NULL
)
SELECT date, sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity
FROM lines
GROUP BY ALL
