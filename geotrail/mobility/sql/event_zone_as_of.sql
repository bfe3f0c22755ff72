-- uses: mobility.sightings
SELECT e.date, e.event_type, e.actor AS user_id, e.ts AS event_ts, s.city_id AS zone_id, s.ts AS message_ts
FROM (FROM typed WHERE event_type IN ('reaction', 'subscription') AND actor IS NOT NULL AND ts IS NOT NULL) e
ASOF LEFT JOIN sightings s ON s.user_id = e.actor AND s.ts <= e.ts
