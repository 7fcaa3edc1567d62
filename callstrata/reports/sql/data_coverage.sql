-- What gold covers.
SELECT min(call_date) AS first_day, max(call_date) AS last_day,
       strftime(first_day, '%d %b %Y') AS first_day_text, strftime(last_day, '%d %b %Y') AS last_day_text,
       count(DISTINCT tower_id) AS towers, count(*) AS gold_rows
FROM $hourly_traffic
