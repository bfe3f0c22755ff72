-- uses: operators.typed
WITH marked AS (
    SELECT actor AS user_id, ts, event_type, ts - lag(ts) OVER (PARTITION BY actor ORDER BY ts) > INTERVAL 30 MINUTE AS opens
    FROM typed
    WHERE actor IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'message') AS message_count
FROM numbered
GROUP BY user_id, session
