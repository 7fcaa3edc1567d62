-- The register and its change records, typed. Register rows have no change id and no time.
SELECT tower_id, site_name, city, district,
       CASE WHEN regexp_full_match(capacity_channels, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(capacity_channels, '-?[0-9]+') AS INTEGER) END AS capacity_channels,
       CASE WHEN regexp_full_match(commissioned_on, '[[:space:]]*\d{4}-\d\d-\d\d[[:space:]]*')
                 AND NOT contains(commissioned_on, '0000-')
            THEN try_cast(regexp_extract(commissioned_on, '\d.*\d') AS DATE) END AS commissioned_on,
       change_id, changed_at
FROM (SELECT * FROM raw_towers UNION BY NAME SELECT * FROM tower_changes)
WHERE tower_id IS NOT NULL
