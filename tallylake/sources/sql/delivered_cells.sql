-- Every non-empty delivered line as a list of cells, beside the header of its file.
WITH split AS (
    SELECT *, list_transform(
                  regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS texts
    FROM delivery_lines
    WHERE line_text <> ''
), markers AS (
    SELECT list(marker) AS markers FROM {{missing_markers}}
)
SELECT run_id, dataset, file_name, line_no, line_text,
       list_transform(texts, lambda cell: if(list_contains(markers, cell), NULL, cell)) AS cells,
       first_value(texts) OVER in_file AS header,
       row_number() OVER in_file > 1 AS is_record
FROM split, markers
WINDOW in_file AS (PARTITION BY run_id, dataset, file_name ORDER BY line_no)
