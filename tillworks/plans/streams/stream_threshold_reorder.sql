SELECT * FROM {{threshold_reorder}}
