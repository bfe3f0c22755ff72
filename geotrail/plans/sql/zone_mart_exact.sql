-- uses: plans.zone_weeks
WITH day_ends AS (
    SELECT date, user_id AS actor, last(city_id ORDER BY ts NULLS FIRST) AS zone_id FROM located GROUP BY ALL
), credited AS (
    SELECT zone_id, date_trunc('week', date)::DATE AS week, date_trunc('month', date)::DATE AS month,
        count(*) FILTER (event_type = 'reaction') AS reactions, count(*) FILTER (event_type = 'subscription') AS subscriptions
    FROM typed JOIN day_ends USING (date, actor)
    GROUP BY ALL
), weeks AS (
    SELECT *, coalesce(reactions, 0) AS week_reaction, coalesce(subscriptions, 0) AS week_subscription
    FROM zone_weeks LEFT JOIN credited USING (zone_id, week, month)
)
SELECT zone_id, week, month,
    (sum(week_reaction) OVER m)::BIGINT AS month_reaction, week_reaction,
    (sum(week_subscription) OVER m)::BIGINT AS month_subscription, week_subscription,
    (sum(week_message) OVER m)::BIGINT AS month_message, week_message,
    (sum(week_user) OVER m)::BIGINT AS month_user, week_user
FROM weeks
WINDOW m AS (PARTITION BY zone_id, month)
