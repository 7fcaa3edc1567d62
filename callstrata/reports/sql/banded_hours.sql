-- Tower-hours with the tower's tier and the hour's band.
SELECT h.*, if(capacity_channels >= 10, 'large', 'small') AS tier,
       CASE WHEN hour_of_day BETWEEN 9 AND 12 OR hour_of_day BETWEEN 17 AND 20 THEN 3
            WHEN hour_of_day BETWEEN 6 AND 21 THEN 2
            ELSE 1 END AS band
FROM $hourly_traffic h
JOIN $silver_towers USING (tower_id)
