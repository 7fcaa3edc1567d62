-- The network's control figures.
SELECT *, total_drops / total_calls AS drop_rate,
       ((20000 * total_drops + total_calls) // (2 * total_calls)) / 100 AS overall_drop_rate
FROM (SELECT count(DISTINCT (tower_id, date_trunc('hour', start_time))) AS gold_rows,
             nullif(count(*), 0) AS total_calls, sum(is_dropped)::BIGINT AS total_drops
      FROM $silver_calls)
