-- uses: operators.streaks
WITH earned AS (
    SELECT user_id, city_id, city_name AS home_city, first_date + 26 AS valid_from
    FROM streaks
    WHERE days >= 27
    QUALIFY city_id = min(city_id) OVER (PARTITION BY user_id, first_date)
), changes AS (
    SELECT * FROM earned QUALIFY city_id IS DISTINCT FROM lag(city_id) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM changes
