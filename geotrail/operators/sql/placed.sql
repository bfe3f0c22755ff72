-- uses: operators.typed
-- Every event with the city nearest to its own position, if it has one.
WITH nearest AS (
    SELECT lat, lon, city_id, city_name, timezone,
        great_circle_km(lat, lon, degrees(rad_latitude), degrees(rad_longitude)) AS km
    FROM (SELECT DISTINCT lat, lon FROM typed WHERE has_position), cities
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY round(km, 6), city_id) = 1
)
SELECT * FROM typed LEFT JOIN nearest USING (lat, lon)
