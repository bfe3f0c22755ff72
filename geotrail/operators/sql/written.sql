-- uses: operators.typed
-- Who has written with whom, from either end; also with themselves.
WITH personal AS (
    SELECT * FROM typed WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
), ends AS (
    SELECT message_from AS user_id, message_to AS contact_id, date, true AS sent FROM personal
    UNION ALL
    SELECT message_to, message_from, date, false FROM personal
)
SELECT user_id, contact_id, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count
FROM ends
GROUP BY ALL
