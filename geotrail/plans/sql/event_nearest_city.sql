-- uses: operators.placed
SELECT date, event_type, actor AS user_id, ts AS event_ts, city_id, km AS distance_km,
    timezone(timezone, timezone('UTC', ts)) AS local_time
FROM placed
