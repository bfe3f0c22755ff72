-- uses: operators.located, zones.zone_days
SELECT zone_id, z.date, count(DISTINCT user_id) FILTER (l.date = z.date) AS users_1d,
    count(DISTINCT user_id) FILTER (l.date > z.date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM zone_days z LEFT JOIN located l ON city_id = zone_id AND l.date BETWEEN z.date - 27 AND z.date
GROUP BY zone_id, z.date
