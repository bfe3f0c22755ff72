-- uses: operators.positioned
WITH distances AS (
    SELECT *, great_circle_km(lat, lon, degrees(rad_latitude), degrees(rad_longitude)) AS km
    FROM (SELECT DISTINCT user_id, ts, lat, lon FROM positioned), districts
)
SELECT user_id, ts AS message_ts, lat, lon, unnest(arg_min({'district_id': district_id, 'distance_km': km}, (km, district_id)))
FROM distances
GROUP BY user_id, ts, lat, lon
