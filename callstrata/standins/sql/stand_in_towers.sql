-- A stand-in register as large as the real one.
WITH register AS (
    SELECT count(*) AS n, list(DISTINCT city ORDER BY city) FILTER (city IS NOT NULL) AS cities FROM raw_towers),
sites AS (
    SELECT n, i, cities[i % len(cities) + 1] AS city, printf('%03d', i + 1) AS number FROM register, range(n) AS r(i))
SELECT 'T' || number AS tower_id, city || ' Site ' || number AS site_name, city, 'D' || (i % 4 + 1) AS district,
       if(3 * i < 2 * n, 10, 2) AS capacity_channels, DATE '2019-01-01' + (11 * (i % 120))::INTEGER AS commissioned_on
FROM sites
