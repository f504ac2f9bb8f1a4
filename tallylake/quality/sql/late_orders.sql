WITH delays AS (
    SELECT max(OrderDate::DATE) OVER (PARTITION BY file_name ORDER BY line_no) - OrderDate::DATE
               AS days_late
    FROM {{exported_orders}}
    WHERE OrderDate IS NOT NULL
)
SELECT days_late, count(*) AS orders,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM delays
GROUP BY days_late
