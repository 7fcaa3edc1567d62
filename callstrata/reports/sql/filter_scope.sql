-- The gold rows of the focus cities and towers.
SELECT *
FROM $gold_tower_hour
WHERE city IN ('Arvenmoor', 'Belquay') AND tower_id IN ('BS000001', 'BS000003', 'BS000006', 'BS000008', 'BS000012')
