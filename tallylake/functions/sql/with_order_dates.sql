-- The rows of `undated`, with its date_text read as OrderDate.
SELECT *,
       CASE WHEN regexp_full_match(date_text,
                    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
                 AND trim(date_text) NOT LIKE '0000%'
            THEN try_cast(regexp_extract(date_text, '[\d-]{10}([ T][\d:]{8}(\.\d{1,6})?)?')
                AS TIMESTAMP)
       END AS OrderDate
FROM undated
