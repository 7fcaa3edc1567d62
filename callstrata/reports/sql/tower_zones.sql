-- Service zones, by the transitive closure of strong links.
WITH RECURSIVE pairs AS (
    SELECT a, b, sum(moves) AS traffic
    FROM (SELECT unnest([from_tower, to_tower]) AS a, unnest([to_tower, from_tower]) AS b, moves FROM $tower_moves)
    GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs
    QUALIFY 10 * traffic >= sum(traffic) OVER (PARTITION BY a) AND 10 * traffic >= sum(traffic) OVER (PARTITION BY b)),
reach(tower_id, other) AS (
    SELECT tower_id, tower_id FROM raw_towers
    UNION
    SELECT tower_id, b FROM reach JOIN links ON a = other),
members AS (SELECT tower_id, min(other) AS zone_id FROM reach GROUP BY ALL),
zones AS (
    SELECT zone_id, count(DISTINCT tower_id) AS zone_towers, count(start_time) AS zone_calls,
           count(*) FILTER (is_dropped = 1) AS zone_drops
    FROM members LEFT JOIN $silver_calls USING (tower_id)
    GROUP BY ALL)
SELECT tower_id, zones.*, zone_drops / nullif(zone_calls, 0) AS zone_drop_rate FROM members JOIN zones USING (zone_id)
