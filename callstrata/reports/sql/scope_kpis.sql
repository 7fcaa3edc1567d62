-- The headline figures of the default scope.
SELECT coalesce(sum(calls), 0)::BIGINT AS total_calls, coalesce(sum(dropped_calls), 0)::BIGINT AS total_drops,
       coalesce(100 * sum(dropped_calls) / sum(calls), 0) AS drop_rate_pct, count(DISTINCT tower_id) AS towers,
       coalesce(100 * avg(utilisation), 0) AS avg_utilisation_pct
FROM $default_scope
