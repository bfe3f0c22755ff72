-- uses: operators.located, operators.positioned, plans.city_dimension_upsert
WITH relocated AS (
    SELECT date, user_id, ts, city_id
    FROM positioned, city_dimension_upsert
    QUALIFY row_number() OVER (
        PARTITION BY date, user_id, ts
        ORDER BY round(great_circle_km(lat, lon, degrees(rad_latitude), degrees(rad_longitude)), 6), city_id) = 1
)
SELECT o.city_id AS old_city_id, n.city_id AS new_city_id, count(*) AS message_count, count(DISTINCT o.user_id) AS user_count
FROM located o LEFT JOIN relocated n ON o.date = n.date AND o.user_id = n.user_id AND o.ts IS NOT DISTINCT FROM n.ts
GROUP BY ALL
