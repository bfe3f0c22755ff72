-- uses: operators.positioned
WITH reached AS (
    SELECT district_id, user_id, date
    FROM districts JOIN positioned ON lat BETWEEN degrees(rad_latitude) - 0.01 AND degrees(rad_latitude) + 0.01
    WHERE great_circle_km(lat, lon, degrees(rad_latitude), degrees(rad_longitude)) <= 0.5
)
SELECT district_id, count(user_id) AS message_count, count(DISTINCT user_id) AS user_count, count(DISTINCT date)::INT AS active_days
FROM districts LEFT JOIN reached USING (district_id)
GROUP BY ALL
