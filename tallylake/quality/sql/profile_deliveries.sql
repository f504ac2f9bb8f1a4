WITH headers AS (
    SELECT run_id, run_ts, dataset, count(*) FILTER (is_record) AS records,
           list_distinct(flatten(list(header) FILTER (NOT is_record))) AS names
    FROM {{delivered_cells}} JOIN delivery_runs USING (run_id)
    WHERE dataset IN ('orders', 'products')
    GROUP BY ALL
), followed AS (
    SELECT *, unnest(list_distinct(names || earlier)) AS column_name
    FROM (SELECT *, lag(names, 1, []) OVER (PARTITION BY dataset ORDER BY run_ts, run_id) AS earlier
          FROM headers)
), counted AS (
    SELECT run_id, dataset, column_name, cells[list_position(header, column_name)] AS cell, count(*) AS n
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{delivered_cells}})
    WHERE is_record AND cell IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, dataset, column_name,
       CASE WHEN column_name NOT IN earlier THEN 'added' WHEN column_name IN names THEN 'kept'
            ELSE 'dropped' END AS drift,
       records, (records - coalesce(sum(n), 0))::BIGINT AS missing, count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count,
       max(length(cell)) AS max_length
FROM followed LEFT JOIN counted USING (run_id, dataset, column_name)
GROUP BY run_id, dataset, column_name, drift, records
