-- uses: operators.streaks
-- The user mart of every date.
WITH arrivals AS (
    SELECT * FROM located
    QUALIFY city_id IS DISTINCT FROM lag(city_id) OVER (PARTITION BY user_id, date ORDER BY ts NULLS FIRST)
), paths AS (
    SELECT user_id, date, list(city_name ORDER BY ts NULLS FIRST) AS travel_array FROM arrivals GROUP BY ALL
), latest AS (
    SELECT user_id, date, last(city_name ORDER BY ts NULLS FIRST) AS act_city FROM located GROUP BY ALL
), homes AS (
    SELECT user_id, first(city_name ORDER BY anchor, city_id) AS home_city FROM streaks WHERE days >= 27 GROUP BY ALL
)
SELECT user_id, act_city, travel_array, len(travel_array)::INT AS travel_count, date, home_city
FROM paths JOIN latest USING (user_id, date) LEFT JOIN homes USING (user_id)
