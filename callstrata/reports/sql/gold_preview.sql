-- The first rows of the default scope.
SELECT * FROM $default_scope ORDER BY tower_id, call_date, hour_of_day LIMIT 500
