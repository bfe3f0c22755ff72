-- uses: operators.track
WITH flows AS (
    SELECT date_trunc('week', date)::DATE AS week, previous_city_id AS from_city_id, city_id AS to_city_id,
        count(*) AS move_count, count(DISTINCT user_id) AS user_count,
        median((epoch_us(ts) - epoch_us(previous_ts)) / 3.6e9) AS median_hours
    FROM track
    WHERE previous_city_id <> city_id
    GROUP BY ALL
)
SELECT f.* EXCLUDE (median_hours), f.move_count - coalesce(b.move_count, 0) AS net_moves, f.median_hours
FROM flows f LEFT JOIN flows b ON b.week = f.week AND b.from_city_id = f.to_city_id AND b.to_city_id = f.from_city_id
