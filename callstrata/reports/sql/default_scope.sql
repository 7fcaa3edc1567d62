-- The gold rows that the dashboard shows when nothing is chosen.
SELECT * FROM $gold_tower_hour WHERE city IS NOT NULL
