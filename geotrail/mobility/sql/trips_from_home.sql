-- uses: operators.track, operators.latest_homes
WITH marked AS (
    SELECT t.*, h.city_id AS home_city_id,
        max(if(t.city_id = h.city_id, step, NULL)) OVER (PARTITION BY user_id ORDER BY step) AS left_at_step
    FROM track t JOIN latest_homes h USING (user_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY left_at_step))::INT AS trip_no, home_city_id,
    first(previous_ts ORDER BY step) AS left_ts, last(next_ts ORDER BY step) AS back_ts,
    count(DISTINCT m.city_id)::INT AS city_count,
    max(great_circle_km(degrees(h.rad_latitude), degrees(h.rad_longitude), degrees(c.rad_latitude), degrees(c.rad_longitude))) AS farthest_km
FROM marked m JOIN cities c USING (city_id) JOIN cities h ON h.city_id = home_city_id
WHERE m.city_id <> home_city_id AND left_at_step IS NOT NULL
GROUP BY user_id, home_city_id, left_at_step
