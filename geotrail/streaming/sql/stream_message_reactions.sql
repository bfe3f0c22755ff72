-- uses: operators.typed
SELECT message_id, m.actor AS author_id, m.ts AS message_ts, r.actor AS reactor_id, r.ts AS reaction_ts,
    min(CASE WHEN m.has_position AND r.has_position THEN great_circle_km(m.lat, m.lon, r.lat, r.lon) END) AS distance_km
FROM typed m JOIN typed r USING (message_id)
WHERE m.event_type = 'message' AND r.event_type = 'reaction' AND m.actor IS NOT NULL AND r.actor IS NOT NULL
  AND r.ts BETWEEN m.ts AND m.ts + INTERVAL 3600 SECOND
GROUP BY message_id, m.actor, m.ts, r.actor, r.ts
