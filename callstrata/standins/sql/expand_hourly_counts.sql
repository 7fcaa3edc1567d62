-- Stand-in calls for the real hourly counts, numbered by a window over the calls themselves.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tower_id, band ORDER BY call_date, hour_of_day, k) AS ordinal
    FROM (SELECT *, unnest(generate_series(1, calls)) AS k FROM $banded_hours))
SELECT printf('%s-%s-%d-%d', tower_id, call_date::VARCHAR, hour_of_day, k) AS call_id, tower_id,
       call_date + to_hours(hour_of_day) + to_seconds((k - 1) * (3600 // calls)) AS start_time,
       ([45, 240, 420][band] + k % 4 * [15, 120, 120][band])::INTEGER AS duration_int, ordinal,
       CASE WHEN ordinal % if(tier = 'large', [360, 180, 72], [20, 10, 6])[band] = 0 THEN 'DROPPED'
            WHEN ordinal % 17 = 1 THEN 'BUSY'
            WHEN ordinal % 23 = 2 THEN 'NO_ANSWER'
            ELSE 'NORMAL' END AS end_cause
FROM numbered
