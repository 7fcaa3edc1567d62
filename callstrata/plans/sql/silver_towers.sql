-- The typed register.
SELECT * EXCLUDE (change_id, changed_at) FROM $tower_states WHERE change_id IS NULL
