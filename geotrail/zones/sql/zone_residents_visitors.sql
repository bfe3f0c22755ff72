-- uses: operators.latest_homes
WITH origins AS (
    SELECT l.city_id AS zone_id, date_trunc('month', date)::DATE AS month, h.city_id AS home, count(DISTINCT user_id) AS users
    FROM located l LEFT JOIN latest_homes h USING (user_id)
    GROUP BY ALL
)
SELECT zone_id, month, sum(if(home = zone_id, users, 0))::BIGINT AS residents,
    sum(if(home <> zone_id, users, 0))::BIGINT AS visitors, sum(if(home IS NULL, users, 0))::BIGINT AS unknown_users,
    first(home ORDER BY users DESC, home) FILTER (home <> zone_id) AS top_origin_id
FROM origins
GROUP BY ALL
