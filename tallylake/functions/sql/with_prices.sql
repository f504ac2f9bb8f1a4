-- The rows of `unpriced`, with its price_text read as Price.
SELECT *,
       CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(price_text) AS DECIMAL(18, 4))
       END AS Price
FROM unpriced
