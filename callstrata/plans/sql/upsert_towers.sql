-- Each tower's latest state.
SELECT * EXCLUDE (change_id, changed_at), change_id AS last_change_id
FROM $tower_states
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
