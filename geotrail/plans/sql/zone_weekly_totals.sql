-- uses: plans.zone_weeks
-- Each event carries its day's total to each message of that day.
WITH carried AS (
    SELECT date, actor AS user_id, event_type, count(*) OVER (PARTITION BY date, actor, event_type) AS day_total
    FROM typed
    WHERE event_type IN ('reaction', 'subscription')
), weighted AS (
    SELECT city_id AS zone_id, date_trunc('week', date)::DATE AS week, date_trunc('month', date)::DATE AS month,
        sum(if(event_type = 'reaction', day_total, 0))::BIGINT AS week_reaction,
        sum(if(event_type = 'subscription', day_total, 0))::BIGINT AS week_subscription
    FROM carried JOIN located USING (date, user_id)
    GROUP BY ALL
), weeks AS (
    SELECT * REPLACE (coalesce(week_reaction, 0) AS week_reaction, coalesce(week_subscription, 0) AS week_subscription)
    FROM zone_weeks LEFT JOIN weighted USING (zone_id, week, month)
)
SELECT zone_id, week, month,
    (sum(week_reaction) OVER m)::BIGINT AS month_reaction, week_reaction,
    (sum(week_subscription) OVER m)::BIGINT AS month_subscription, week_subscription,
    (sum(week_message) OVER m)::BIGINT AS month_message, week_message,
    (sum(week_user) OVER m)::BIGINT AS month_user, week_user
FROM weeks
WINDOW m AS (PARTITION BY zone_id, month)
