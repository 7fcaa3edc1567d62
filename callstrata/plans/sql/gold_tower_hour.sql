-- The tower-hour table.
SELECT tower_id, site_name, city, district, capacity_channels, call_date, hour_of_day, calls, dropped_calls, drop_rate,
       peak_concurrent, peak_concurrent / nullif(capacity_channels, 0) AS utilisation, avg_duration_seconds
FROM $hourly_traffic
JOIN $peak_concurrency USING (tower_id, call_date, hour_of_day)
JOIN $silver_towers USING (tower_id)
