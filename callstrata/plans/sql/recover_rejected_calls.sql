-- The calls that are valid at towers which only a change record registers.
WITH raw_towers AS (SELECT tower_id FROM tower_changes EXCEPT SELECT tower_id FROM main.raw_towers)
SELECT * FROM ${silver_calls}
