-- uses: operators.points
WITH steps AS (
    SELECT *, lag(ts) OVER w AS from_ts, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon
    FROM points
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, lat, lon)
)
SELECT *, great_circle_km(from_lat, from_lon, lat, lon) AS hop_km FROM steps
