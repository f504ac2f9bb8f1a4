WITH unpriced AS (
    SELECT *, cells[list_position(header, 'ProductID')] AS id_text,
           if(regexp_full_match(id_text, ' *[+-]?\d+ *'), try_cast(id_text AS BIGINT), NULL)
               AS ProductID,
           cells[list_position(header, 'ProductName')] AS ProductName,
           cells[list_position(header, 'Price')] AS price_text
    FROM {{delivered_cells}}
    WHERE dataset = 'products' AND is_record
)
SELECT run_id, file_name, line_no, ProductID, ProductName, Price,
       len(cells) > len(header) OR (id_text IS NOT NULL AND ProductID IS NULL)
           OR (price_text IS NOT NULL AND Price IS NULL) AS bad_cells
FROM {{with_prices}}
