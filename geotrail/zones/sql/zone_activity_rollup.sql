-- uses: operators.placed
WITH known AS (
    SELECT city_id AS zone_id, date_trunc('month', date)::DATE AS month, date_trunc('week', date)::DATE AS week, event_type, actor
    FROM placed
    WHERE event_type IN ('message', 'reaction', 'subscription')
)
SELECT CASE grouping(zone_id, month, week)
           WHEN 0 THEN 'zone_week' WHEN 1 THEN 'zone_month' WHEN 3 THEN 'zone' WHEN 5 THEN 'month' ELSE 'all' END AS level,
    zone_id, month, week, count(*) FILTER (event_type = 'message') AS message_count,
    count(*) FILTER (event_type = 'reaction') AS reaction_count,
    count(*) FILTER (event_type = 'subscription') AS subscription_count, count(DISTINCT actor) AS user_count
FROM known
GROUP BY GROUPING SETS ((zone_id, month, week), (zone_id, month), (zone_id), (month), ())
HAVING count(*) > 0
