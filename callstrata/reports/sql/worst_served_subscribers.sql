-- Each city's ten subscribers with the most drops.
WITH at_towers AS (
    SELECT city, subscriber_id, tower_id, count(*) AS n, count(*) FILTER (is_dropped = 1) AS d
    FROM $silver_calls JOIN raw_towers USING (tower_id)
    WHERE city IS NOT NULL AND subscriber_id IS NOT NULL
    GROUP BY ALL),
in_cities AS (
    SELECT city, subscriber_id, sum(n)::BIGINT AS calls, sum(d)::BIGINT AS drops,
           first(tower_id ORDER BY d DESC, tower_id) AS worst_tower_id
    FROM at_towers GROUP BY city, subscriber_id)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY drops DESC, calls, subscriber_id))::INTEGER AS position,
       subscriber_id, calls, drops, worst_tower_id
FROM in_cities
WHERE drops > 0
QUALIFY position <= 10
