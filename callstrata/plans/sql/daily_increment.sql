-- Gold rebuilt from the feed, the new delivery and the latest register, with how each row differs from before.
WITH earlier AS (SELECT * FROM $gold_tower_hour),
latest_towers AS MATERIALIZED (SELECT tower_id, site_name, city, district, capacity_channels::VARCHAR AS capacity_channels,
                                      commissioned_on::VARCHAR AS commissioned_on FROM $upsert_towers),
raw_calls AS (SELECT * FROM main.raw_calls UNION ALL BY NAME SELECT * FROM $delivered_calls),
raw_towers AS (SELECT * FROM latest_towers)
SELECT g.*,
       CASE WHEN e.calls IS NULL THEN 'inserted'
            WHEN (g.calls, g.dropped_calls, g.peak_concurrent, g.avg_duration_seconds) IS DISTINCT FROM
                 (e.calls, e.dropped_calls, e.peak_concurrent, e.avg_duration_seconds) THEN 'calls_changed'
            WHEN (g.site_name, g.city, g.district, g.capacity_channels) IS DISTINCT FROM
                 (e.site_name, e.city, e.district, e.capacity_channels) THEN 'tower_changed'
            ELSE 'unchanged' END AS row_change
FROM ${gold_tower_hour} g
LEFT JOIN earlier e USING (tower_id, call_date, hour_of_day)
