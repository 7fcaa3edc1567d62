-- Each layer's rows against the number that its input implies.
SELECT *, row_count = expected AS passed
FROM (VALUES
    ('bronze_towers', (SELECT count(*) FROM raw_towers), (SELECT count(*) FROM raw_towers)),
    ('bronze_calls', (SELECT count(*) FROM $feed_records), (SELECT count(*) FROM raw_calls)),
    ('silver_calls', (SELECT count(*) FROM $silver_calls),
     (SELECT count(DISTINCT [call_id]) FROM raw_calls) - (SELECT count(DISTINCT [call_id]) FROM $silver_rejects)),
    ('gold_tower_hour', (SELECT count(*) FROM $gold_tower_hour),
     (SELECT count(DISTINCT (tower_id, date_trunc('hour', start_time))) FROM $silver_calls))
) AS layers(layer, row_count, expected)
