-- uses: operators.placed_messages
WITH numbered AS (
    SELECT *, date - (row_number() OVER (PARTITION BY user_id, city_id ORDER BY date))::INT AS anchor
    FROM (SELECT DISTINCT user_id, city_id, date FROM placed_messages)
), runs AS (
    SELECT user_id, city_id, max(date) AS ends, count(*)::INT AS days FROM numbered GROUP BY user_id, city_id, anchor
)
SELECT user_id, city_id, sum(days)::INT AS active_days, max(ends) AS last_date, arg_max(days, ends) AS latest_streak,
    max(days) AS longest_streak, max(days) >= 27 AS is_home
FROM runs
GROUP BY ALL
