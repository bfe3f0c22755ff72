-- uses: plans.user_mart_day
-- Only a streak whose 27th date has come by the run date makes a home.
SELECT * REPLACE ((
    SELECT first(city_name ORDER BY anchor, city_id)
    FROM streaks s
    WHERE s.user_id = m.user_id AND s.days >= 27 AND s.first_date + 26 <= m.date
) AS home_city)
FROM user_mart_day m
