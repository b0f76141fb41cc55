SELECT * FROM {{inventory_replay}}
