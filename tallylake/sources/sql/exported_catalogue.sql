WITH unpriced AS (
    SELECT productid AS ProductID, suppliersid AS SuppliersID, categoryid AS CategoryID,
           CASE WHEN productname NOT IN {{missing_markers}} THEN productname END AS ProductName,
           CASE WHEN price NOT IN {{missing_markers}} THEN price END AS price_text
    FROM product_export
)
FROM {{with_prices}}
