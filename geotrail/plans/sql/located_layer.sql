-- uses: operators.located
SELECT user_id, ts AS message_ts, city_name, timezone, city_id, date, 'message' AS event_type FROM located
