-- Each date's network-wide peak, by one running sum with an extra point at every midnight.
WITH points AS (SELECT unnest([event_ts, date_trunc('day', event_ts)]) AS instant, unnest([delta, 0]) AS step
                FROM $concurrency_timeline),
curve AS (SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS in_progress FROM points GROUP BY instant)
SELECT instant::DATE AS call_date, in_progress AS peak_calls, instant AS peak_at
FROM curve
WHERE in_progress > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY in_progress DESC, instant) = 1
