-- uses: operators.track
WITH islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY user_id, city_id ORDER BY step) AS island FROM track
), stays AS (
    SELECT user_id, city_id, min(step) AS first_step, min(ts) AS arrived_ts, max(ts) AS last_seen_ts, count(*) AS message_count
    FROM islands
    GROUP BY user_id, city_id, island
)
SELECT user_id, (row_number() OVER w)::INT AS stay_no, city_id, lag(city_id) OVER w AS previous_city_id,
    arrived_ts, last_seen_ts, lead(arrived_ts) OVER w AS left_ts, message_count
FROM stays
WINDOW w AS (PARTITION BY user_id ORDER BY first_step)
