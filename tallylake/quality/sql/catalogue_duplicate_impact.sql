WITH repeated AS (
    SELECT ProductID, count(*) AS catalogue_rows, min(coalesce(Price, 0)) AS lowest,
           max(coalesce(Price, 0)) AS highest
    FROM {{exported_catalogue}}
    WHERE ProductID IS NOT NULL
    GROUP BY ProductID
    HAVING count(*) > 1
), sold AS (
    SELECT ProductID, count(*) AS items, sum(Quantity)::DECIMAL(20, 0) AS units
    FROM {{exported_items}}
    GROUP BY ALL
), reported AS (
    SELECT ProductID, sum(Revenue) AS revenue FROM {{exported_lines}} GROUP BY ALL
)
SELECT ProductID, catalogue_rows, lowest::DOUBLE AS min_price, highest::DOUBLE AS max_price,
       coalesce(items, 0) AS items,
       coalesce(units * (catalogue_rows - 1), 0)::BIGINT AS extra_quantity,
       coalesce(revenue - units * highest, 0)::DOUBLE AS extra_revenue
FROM repeated LEFT JOIN sold USING (ProductID) LEFT JOIN reported USING (ProductID)
