-- Channels for at most 2% blocking, by the Erlang B recurrence from zero channels.
WITH RECURSIVE trunks(tower_id, offered, channels, blocked) AS (
    SELECT tower_id, max(erlangs), 0, 1::DOUBLE FROM $carried_traffic GROUP BY tower_id
    UNION ALL
    SELECT tower_id, offered, channels + 1, 1 / (1 + (channels + 1) / (offered * blocked))
    FROM trunks WHERE blocked > 0.02)
SELECT t.tower_id, coalesce(offered, 0) AS peak_erlangs, coalesce(channels, 0) AS channels_needed,
       coalesce(blocked, 0) AS blocking, capacity_channels,
       CASE WHEN capacity_channels >= 0 THEN greatest(channels_needed - capacity_channels, 0) END AS shortfall
FROM $silver_towers t
LEFT JOIN trunks ON trunks.tower_id = t.tower_id AND blocked <= 0.02
