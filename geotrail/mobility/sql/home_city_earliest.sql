-- uses: operators.streaks
SELECT user_id, city_id, city_name AS home_city, first_date, last_date, days
FROM streaks
WHERE days >= 27
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY anchor, city_id) = 1
