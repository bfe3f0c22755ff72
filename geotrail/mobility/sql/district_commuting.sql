-- uses: operators.placed, zones.message_nearest_district
WITH clocks AS (
    SELECT user_id, district_id, (message_ts AT TIME ZONE 'UTC') AT TIME ZONE timezone AS clock
    FROM message_nearest_district JOIN (SELECT DISTINCT lat, lon, timezone FROM placed) USING (lat, lon)
), presence AS (
    SELECT user_id, district_id, count(DISTINCT clock::DATE) AS days, count(*) AS points,
        CASE WHEN hour(clock) >= 20 OR hour(clock) < 8 THEN 'home'
             WHEN hour(clock) >= 9 AND hour(clock) < 17 AND isodow(clock) <= 5 THEN 'work' END AS kind
    FROM clocks GROUP BY ALL
), chosen AS (
    SELECT * FROM presence JOIN districts USING (district_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, kind ORDER BY days DESC, points DESC, district_id) = 1
), flows AS (
    SELECT h.district_id AS home_district_id, w.district_id AS work_district_id, count(*) AS user_count,
        great_circle_km(degrees(h.rad_latitude), degrees(h.rad_longitude), degrees(w.rad_latitude), degrees(w.rad_longitude)) AS km
    FROM chosen h JOIN chosen w ON h.user_id = w.user_id AND h.kind = 'home' AND w.kind = 'work'
    GROUP BY ALL
)
SELECT * EXCLUDE (km), user_count / sum(user_count) OVER (PARTITION BY home_district_id) AS home_share, km AS distance_km
FROM flows
