-- All dashboard panels for the cities that it opens with.
WITH chosen AS (
    SELECT tower_id, call_date, hour_of_day, peak_concurrent, utilisation, calls AS n, coalesce(dropped_calls, 0) AS d
    FROM $gold_tower_hour
    WHERE city IN ('Arvenmoor', 'Belquay', 'Dovrenné')),
days AS (SELECT tower_id, sum(n) AS n, sum(d) AS d FROM chosen GROUP BY tower_id, call_date),
panels(panel, label, calls, drops, figure) AS (
    SELECT 'kpi', 'drop_rate_pct', sum(n), sum(d), 100 * sum(d) / sum(n) FROM chosen
    UNION ALL SELECT 'kpi', 'towers', sum(n), sum(d), count(DISTINCT tower_id) FROM chosen
    UNION ALL SELECT 'kpi', 'avg_utilisation_pct', sum(n), sum(d), 100 * avg(utilisation) FROM chosen
    UNION ALL SELECT 'hour', hour_of_day::VARCHAR, sum(n), sum(d), 100 * sum(d) / sum(n) FROM chosen GROUP BY 2
    UNION ALL SELECT 'concurrency', peak_concurrent::VARCHAR, sum(n), sum(d), 100 * sum(d) / sum(n)
              FROM chosen GROUP BY 2
    UNION ALL (SELECT 'top_towers', tower_id, sum(n), sum(d), ((20000 * sum(d) + sum(n)) // (2 * sum(n))) / 100
               FROM chosen GROUP BY 2 ORDER BY sum(d) / sum(n) DESC, tower_id LIMIT 12)
    UNION ALL SELECT 'watchlist', tower_id, sum(n), sum(d), count(*) FILTER (20 * d > n) AS bad_days
              FROM days GROUP BY 2 HAVING bad_days > 10)
SELECT panel, label, coalesce(calls, 0)::BIGINT AS calls, coalesce(drops, 0)::BIGINT AS drops,
       coalesce(figure, 0)::DOUBLE AS figure
FROM panels
