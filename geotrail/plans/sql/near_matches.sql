-- uses: plans.rule_pairs, operators.placed_messages
-- Every message of user_left against every message of user_right that lies near it.
SELECT p.date AS run_date, user_left, user_right, l.ts, round(l.km, 6) AS city_km, l.ts::DATE AS processed_dttm,
    l.city_id AS zone_id, timezone(l.timezone, timezone('UTC', l.ts)) AS local_time,
    great_circle_km(l.lat, l.lon, r.lat, r.lon) AS apart_km
FROM (SELECT DISTINCT date, user_left, user_right FROM rule_pairs) p
JOIN placed_messages l ON l.date = p.date AND l.user_id = user_left
JOIN placed_messages r ON r.date = p.date AND r.user_id = user_right
WHERE apart_km < 1001
