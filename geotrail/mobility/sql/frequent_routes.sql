-- uses: operators.track
WITH paths AS (
    SELECT user_id, list(city_id) OVER (PARTITION BY user_id ORDER BY step ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM track
    WHERE previous_city_id IS DISTINCT FROM city_id
)
SELECT array_to_string(ahead[:stops], '>') AS route, stops, count(DISTINCT user_id) AS user_count, count(*) AS occurrence_count
FROM paths JOIN (VALUES (3), (4), (5)) lengths(stops) ON len(ahead) >= stops
GROUP BY ALL
HAVING user_count >= 2
