-- uses: operators.located, zones.zone_days
WITH senders AS (
    SELECT city_id AS zone_id, date, user_id, count(*) AS messages FROM located GROUP BY ALL
), days AS (
    SELECT zone_id, date, coalesce(sum(messages), 0)::BIGINT AS message_count, max(messages) / sum(messages) AS top_sender_share
    FROM zone_days LEFT JOIN senders USING (zone_id, date)
    GROUP BY ALL
)
SELECT zone_id, date, message_count, median(message_count) OVER before AS baseline, top_sender_share
FROM days
WINDOW before AS (PARTITION BY zone_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 14 AND message_count >= 10 AND message_count > 3 * baseline
