-- uses: plans.feed_lines_ingest, operators.subscribed, operators.written
WITH live AS (
    SELECT * FROM feed_lines_ingest WHERE event_type = 'message' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), matched AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, min(greatest(a.event_ts, b.event_ts)) AS first_match_ts
    FROM live a JOIN live b ON b.event_ts BETWEEN a.event_ts - INTERVAL 600 SECOND AND a.event_ts + INTERVAL 600 SECOND
    WHERE a.user_id < b.user_id AND great_circle_km(a.lat, a.lon, b.lat, b.lon) < 1001
    GROUP BY ALL
)
SELECT m.*, count(*) AS shared_channels
FROM matched m
JOIN subscribed l ON l.user_id = user_left
JOIN subscribed r ON r.user_id = user_right AND r.channel_id = l.channel_id
WHERE NOT EXISTS (FROM written w WHERE w.user_id = user_left AND w.contact_id = user_right)
GROUP BY ALL
