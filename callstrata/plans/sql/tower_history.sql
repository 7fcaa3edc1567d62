-- Each tower's distinct states, with the time in which they were in force.
WITH in_force AS (
    SELECT *, (site_name, city, district, capacity_channels, commissioned_on) AS state
    FROM $tower_states
    QUALIFY row_number() OVER (PARTITION BY tower_id, changed_at ORDER BY change_id DESC) = 1),
altered AS (
    SELECT * FROM in_force
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tower_id ORDER BY changed_at NULLS FIRST))
SELECT tower_id, (row_number() OVER life)::INTEGER AS version, site_name, city, district, capacity_channels,
       commissioned_on, changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
FROM altered
WINDOW life AS (PARTITION BY tower_id ORDER BY changed_at NULLS FIRST)
