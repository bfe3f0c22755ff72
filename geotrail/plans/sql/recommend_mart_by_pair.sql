-- uses: plans.near_matches
SELECT user_left, user_right, processed_dttm, zone_id, local_time,
    min(apart_km) OVER (PARTITION BY user_left, user_right) AS distance_km
FROM near_matches
WHERE run_date = '2022-02-01'
QUALIFY row_number() OVER (PARTITION BY user_left, user_right ORDER BY ts DESC NULLS LAST, city_km, zone_id) = 1
