-- uses: mobility.sightings
WITH sent AS (
    SELECT DISTINCT user_id, message_to, ts, lat, lon, city_id FROM placed_messages WHERE ts IS NOT NULL AND message_to <> user_id
)
SELECT m.city_id AS from_zone_id, s.city_id AS to_zone_id, count(*) AS message_count,
    count(DISTINCT (m.user_id, m.message_to)) AS pair_count
FROM sent m ASOF LEFT JOIN sightings s ON s.user_id = m.message_to AND s.ts <= m.ts
GROUP BY ALL
