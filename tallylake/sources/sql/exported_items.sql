WITH baskets AS (FROM {{exported_orders}} WHERE OrderDate IS NOT NULL)
SELECT * EXCLUDE (products, state, items), unnest(items, recursive := true)
FROM {{with_basket_states}}
