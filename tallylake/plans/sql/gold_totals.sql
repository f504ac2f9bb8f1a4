SELECT table_name, count(group_key) AS row_count,
       coalesce(sum(revenue::DECIMAL(38, 4)), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM unnest(['sales_per_order', 'sales_by_day', 'sales_by_month', 'sales_by_year',
    'sales_by_product'])
         AS gold(table_name)
LEFT JOIN {{build_gold}} USING (table_name)
GROUP BY ALL
