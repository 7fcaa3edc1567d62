-- Each tower's busiest span, by a sliding window.
WITH spans AS (
    SELECT tower_id, start_time AS span_start, count(*) OVER span AS calls,
           (sum(coalesce(is_dropped, 0)) OVER span)::BIGINT AS drops
    FROM $silver_calls
    WINDOW span AS (PARTITION BY tower_id ORDER BY start_time
                    RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING))
SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY calls DESC, span_start) = 1
