-- uses: plans.user_mart, plans.zone_mart, plans.recommend_mart, operators.subscribed, operators.written
-- The rows and control total of every dataset and period of a fully built lake.
WITH newest AS (SELECT max(date) AS day FROM geo_events)
SELECT 'ods_events' AS dataset, date AS period, count(*) AS row_count, count(*) FILTER (has_position) AS control_total
FROM typed GROUP BY ALL
UNION ALL SELECT 'city_events', date, count(*), count(DISTINCT (user_id, city_id)) FROM located GROUP BY ALL
UNION ALL SELECT 'subscriptions', day, count(*), sum(event_count)::BIGINT FROM subscribed, newest GROUP BY ALL
UNION ALL SELECT 'contacts', day, count(*), sum(sent_count)::BIGINT FROM written, newest GROUP BY ALL
UNION ALL SELECT 'city_streaks', day, count(*), sum(days)::BIGINT FROM streaks, newest GROUP BY ALL
UNION ALL SELECT 'user_mart', date, count(*), count(home_city) FROM user_mart GROUP BY ALL
UNION ALL SELECT 'zone_mart', month, count(*), sum(week_reaction)::BIGINT FROM zone_mart GROUP BY ALL
UNION ALL SELECT 'recommend_mart', day, count(*), count(DISTINCT (user_left, user_right))
FROM recommend_mart JOIN newest ON run_date = day GROUP BY ALL
