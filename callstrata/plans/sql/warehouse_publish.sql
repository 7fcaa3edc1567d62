-- The hand-over's control figures, straight from gold.
SELECT gold_rows, total_calls, total_drops, overall_drop_rate,
       (SELECT count(*) FROM $worst_hour) AS worst_hour_rows,
       (SELECT count(*) FROM $watchlist) AS watchlist_rows,
       (SELECT count(*) FROM $rate_by_concurrency) AS concurrency_rows,
       0::BIGINT AS second_load_rows
FROM $overall_totals
