-- uses: operators.placed
SELECT city_id AS zone_id, date_trunc('hour', ts) AS hour_start, count(*) FILTER (event_type = 'message') AS message_count,
    count(*) FILTER (event_type = 'reaction') AS reaction_count, count(*) FILTER (event_type = 'subscription') AS subscription_count
FROM placed
WHERE event_type IN ('message', 'reaction', 'subscription') AND ts IS NOT NULL AND has_position
GROUP BY ALL
