-- uses: operators.track
-- One track message per user and time: that of the greatest date.
SELECT user_id, ts, arg_max(city_id, date) AS city_id FROM track GROUP BY ALL
