-- uses: operators.placed_messages
SELECT date, user_id, ts, city_id, city_name, timezone
FROM placed_messages
QUALIFY row_number() OVER (PARTITION BY date, user_id, ts ORDER BY round(km, 6), city_id) = 1
