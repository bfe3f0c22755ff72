-- uses: operators.track, operators.contacts
WITH journeys AS (
    SELECT DISTINCT user_id, previous_city_id, city_id, ts::DATE AS day FROM track WHERE previous_city_id <> city_id
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_moves, min(day) AS first_day, max(day) AS last_day
FROM journeys a
JOIN journeys b USING (previous_city_id, city_id, day)
JOIN contacts c ON c.user_id = a.user_id AND c.contact_id = b.user_id
WHERE a.user_id < b.user_id
GROUP BY ALL
