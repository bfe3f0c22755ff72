-- uses: operators.placed_messages
SELECT user_id, ts AS message_ts, city_id, city_name AS act_city, timezone(timezone, timezone('UTC', ts)) AS local_time
FROM placed_messages
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, round(km, 6), city_id) = 1
