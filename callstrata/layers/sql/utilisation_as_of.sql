-- Utilisation against the capacity in force when each hour began.
SELECT g.tower_id, call_date, hour_of_day, peak_concurrent, utilisation,
       s.capacity_channels AS capacity_as_of, peak_concurrent / nullif(s.capacity_channels, 0) AS utilisation_as_of
FROM $gold_tower_hour g
JOIN $tower_states s
  ON s.tower_id = g.tower_id AND coalesce(s.changed_at, '-infinity') <= call_date + to_hours(hour_of_day)
QUALIFY row_number() OVER (
    PARTITION BY g.tower_id, call_date, hour_of_day ORDER BY s.changed_at DESC NULLS LAST, s.change_id DESC) = 1
