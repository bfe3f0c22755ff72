-- uses: operators.located
WITH arrivals AS (
    SELECT * FROM located QUALIFY city_id IS DISTINCT FROM lag(city_id) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, date)
)
SELECT user_id, list(city_name ORDER BY ts NULLS FIRST, date) AS travel_array, count(*)::INT AS travel_count,
    count(DISTINCT city_id)::INT AS city_count
FROM arrivals
GROUP BY ALL
