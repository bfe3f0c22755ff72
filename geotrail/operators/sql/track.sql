-- uses: operators.located
SELECT *, row_number() OVER w AS step, lag(city_id) OVER w AS previous_city_id,
    lag(ts) OVER w AS previous_ts, lead(ts) OVER w AS next_ts
FROM located
WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, date)
