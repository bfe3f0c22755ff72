-- uses: operators.located
WITH hours AS (
    SELECT city_id AS zone_id, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour,
        count(*) AS message_count, count(DISTINCT user_id) AS user_count
    FROM (SELECT *, timezone(timezone, timezone('UTC', ts)) AS clock FROM located WHERE ts IS NOT NULL)
    GROUP BY ALL
)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY zone_id) AS zone_share FROM hours
