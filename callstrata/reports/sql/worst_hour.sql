-- Each tower's hour of day that no other hour beats.
SELECT * RENAME (hour_pct AS worst_hour_pct)
FROM $rate_by_tower_hour h
WHERE NOT EXISTS (
    FROM $rate_by_tower_hour o
    WHERE o.tower_id = h.tower_id
      AND (coalesce(o.drops / o.calls, -1), -o.hour_of_day) > (coalesce(h.drops / h.calls, -1), -h.hour_of_day))
ORDER BY worst_hour_pct DESC NULLS LAST, tower_id
