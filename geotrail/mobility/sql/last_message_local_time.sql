-- uses: operators.located
SELECT user_id, date, ts AS message_ts, city_id, city_name AS act_city, timezone,
    timezone(timezone, timezone('UTC', ts)) AS local_time
FROM located
QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY ts DESC NULLS LAST) = 1
