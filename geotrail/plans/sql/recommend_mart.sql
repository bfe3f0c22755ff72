-- uses: plans.near_matches
SELECT run_date, user_left, user_right, processed_dttm, zone_id, local_time
FROM near_matches
QUALIFY row_number() OVER (PARTITION BY run_date, ts ORDER BY city_km, zone_id, user_left, user_right) = 1
