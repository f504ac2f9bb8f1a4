WITH baskets AS (FROM order_snapshots)
SELECT ingestion_date, state, count(*) AS orders, min(orderid) AS first_order_id
FROM {{with_basket_states}}
GROUP BY ALL
