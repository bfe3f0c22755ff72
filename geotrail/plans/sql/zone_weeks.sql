-- uses: operators.located
-- Messages and new users per zone, month and week.
WITH numbered AS (
    SELECT city_id AS zone_id, date_trunc('week', date)::DATE AS week, date_trunc('month', date)::DATE AS month,
        row_number() OVER (PARTITION BY user_id, date_trunc('month', date) ORDER BY ts NULLS FIRST, date) AS place
    FROM located
)
SELECT zone_id, week, month, count(*) AS week_message, count(*) FILTER (place = 1) AS week_user
FROM numbered
GROUP BY ALL
