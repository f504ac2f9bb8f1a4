WITH lines AS {{exported_lines}}
FROM {{stacked_sales}}
