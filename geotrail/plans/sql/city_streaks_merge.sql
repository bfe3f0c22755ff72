-- uses: operators.streaks
SELECT user_id, city_id, first_date, last_date, days FROM streaks
