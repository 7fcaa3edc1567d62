-- Figures per district, per city and for the network.
SELECT ['district', 'city', NULL, 'network'][grouping(city, district) + 1] AS level, city, district,
       count(DISTINCT tower_id) AS towers, sum(calls)::BIGINT AS calls, sum(dropped_calls)::BIGINT AS drops,
       100 * sum(dropped_calls) / sum(calls) AS drop_rate_pct, 100 * avg(utilisation) AS avg_utilisation_pct
FROM $gold_tower_hour
GROUP BY ROLLUP (city, district)
