FROM {{build_gold}}
