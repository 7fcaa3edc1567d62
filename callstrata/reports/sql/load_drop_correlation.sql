-- Each tower's line of drop rate on peak.
SELECT tower_id, count(*) AS tower_hours,
       CASE WHEN count(DISTINCT peak_concurrent) > 1 THEN regr_slope(drop_rate, peak_concurrent) END AS slope,
       CASE WHEN count(DISTINCT peak_concurrent) > 1 AND count(DISTINCT drop_rate) > 1
            THEN corr(drop_rate, peak_concurrent) END AS correlation
FROM $gold_tower_hour
WHERE drop_rate IS NOT NULL
GROUP BY tower_id
