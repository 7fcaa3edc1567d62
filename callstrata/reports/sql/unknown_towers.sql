-- Unregistered tower ids and their likely spelling.
SELECT *, (SELECT min(t.tower_id) FROM raw_towers t
           WHERE upper(trim(t.tower_id, ' ')) = upper(trim(u.tower_id, ' '))) AS likely_tower_id
FROM (SELECT tower_id, count(*) AS calls, min(start_time) AS first_start, max(start_time) AS last_start
      FROM $assessed_records WHERE NOT tower_known GROUP BY ALL) u
