-- The rows of `baskets`, with the state of their products and, if sound, its list of items.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, products, replace(products, chr(39), '"') AS text
    FROM (SELECT DISTINCT products FROM baskets)
), parsed AS (
    -- DuckDB's reader also takes trailing commas, NaN and Infinity.
    SELECT text_no,
           CASE WHEN json_valid(text) AND NOT regexp_matches(
                         regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                         '(?i),\s*[\]}]|nan|inf')
                THEN json(text)
           END AS document
    FROM texts
), repeated_keys AS (
    SELECT text_no
    FROM parsed, json_tree(parsed.document) AS node
    GROUP BY text_no, node.parent, node.key
    HAVING count(*) > 1
), entries AS (
    SELECT text_no, unnest(json_extract(document, '$[*]')) AS entry FROM parsed
), fields AS (
    SELECT text_no, json_type(entry) AS entry_type,
           coalesce(json_type(entry, '$.ProductID'), 'NULL') AS id_type,
           json_extract_string(entry, '$.ProductID') AS id,
           coalesce(json_type(entry, '$.Quantity'), 'ABSENT') AS quantity_type,
           json_extract_string(entry, '$.Quantity') AS amount
    FROM entries
), typed AS (
    SELECT text_no, entry_type, id_type,
           CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN try_cast(id AS BIGINT)
                WHEN id_type = 'DOUBLE' AND try_cast(id AS DOUBLE) % 1 = 0
                    THEN try_cast(try_cast(id AS DOUBLE) AS BIGINT)
           END AS ProductID,
           CASE WHEN quantity_type = 'ABSENT' THEN 0
                WHEN quantity_type = 'BOOLEAN' THEN (amount = 'true')::BIGINT
                WHEN quantity_type = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE))
                    AS BIGINT)
                WHEN regexp_full_match(amount, ' *[+-]?\d+ *') THEN try_cast(amount AS BIGINT)
           END AS Quantity
    FROM fields
), readable AS (
    SELECT text_no, list({'ProductID': ProductID, 'Quantity': Quantity}) AS items
    FROM typed
    GROUP BY text_no
    HAVING bool_and(entry_type = 'OBJECT' AND Quantity IS NOT NULL
                    AND (id_type = 'NULL' OR ProductID IS NOT NULL))
), judged AS (
    SELECT text_no, items,
           CASE WHEN document IS NULL OR text_no IN (FROM repeated_keys) THEN 'malformed'
                WHEN document::VARCHAR IN ('[]', '{}', '""') THEN 'empty'
                WHEN items IS NOT NULL THEN 'sound'
           END AS state
    FROM parsed LEFT JOIN readable USING (text_no)
)
SELECT baskets.*, coalesce(judged.state, 'faulty') AS state,
       CASE WHEN judged.state = 'sound' THEN judged.items END AS items
FROM baskets LEFT JOIN (texts JOIN judged USING (text_no)) USING (products)
