-- The towers of two cities, and the first gold rows of some of them.
WITH in_cities AS (SELECT * FROM $gold_tower_hour WHERE city IN ('Belquay', 'Cindrath'))
SELECT 'preview' AS panel, (row_number() OVER (ORDER BY tower_id, call_date, hour_of_day))::INTEGER AS position, *
FROM in_cities
WHERE tower_id IN ('BS000001', 'BS000006', 'BS000007', 'BS000008', 'BS000011', 'BS000012')
QUALIFY position <= 500
UNION ALL BY NAME
SELECT 'towers' AS panel, (row_number() OVER (ORDER BY tower_id))::INTEGER AS position, tower_id, city
FROM (SELECT DISTINCT tower_id, city FROM in_cities)
