-- Traffic and drop percent by tier and band.
SELECT tier, band, count(*) AS tower_hours, sum(calls)::BIGINT AS calls, sum(dropped_calls)::BIGINT AS drops,
       avg(calls) AS calls_per_hour, 100 * sum(dropped_calls) / sum(calls) AS drop_rate_pct
FROM $banded_hours
GROUP BY ALL
