-- Gold after a trip through CSV, which turns empty text into null.
SELECT * REPLACE (nullif(site_name, '') AS site_name, nullif(city, '') AS city, nullif(district, '') AS district)
FROM $gold_tower_hour
