-- uses: operators.points, operators.contacts
WITH met AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS encounter_count,
        min(greatest(a.ts, b.ts)) AS first_ts, max(greatest(a.ts, b.ts)) AS last_ts
    FROM points a JOIN points b ON b.ts BETWEEN a.ts - INTERVAL 600 SECOND AND a.ts + INTERVAL 600 SECOND
    WHERE sign(b.user_id::HUGEINT - a.user_id) = 1 AND great_circle_km(a.lat, a.lon, b.lat, b.lon) <= 0.1
    GROUP BY ALL
)
SELECT *, EXISTS (FROM contacts WHERE user_id = user_left AND contact_id = user_right) AS are_contacts FROM met
