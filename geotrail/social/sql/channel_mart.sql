-- uses: operators.subscribed
WITH joined AS (
    SELECT channel_id, user_id, date_trunc('week', first_date)::DATE AS week FROM subscribed
), posts AS (
    SELECT channel_id, message_id, date_trunc('week', min(date))::DATE AS week
    FROM typed WHERE event_type = 'message' AND channel_id IS NOT NULL AND message_id IS NOT NULL GROUP BY ALL
), responses AS (
    SELECT posts.channel_id, message_id, actor, date_trunc('week', min(date))::DATE AS week
    FROM posts JOIN typed USING (message_id) WHERE event_type = 'reaction' AND actor IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT channel_id, week FROM joined UNION SELECT channel_id, week FROM posts UNION SELECT channel_id, week FROM responses
), counted AS (
    SELECT channel_id, week,
        (SELECT count(*) FROM joined j WHERE j.channel_id = w.channel_id AND j.week = w.week) AS new_subscribers,
        (SELECT count(*) FROM joined j WHERE j.channel_id = w.channel_id AND j.week <= w.week) AS total_subscribers,
        (SELECT count(*) FROM posts p WHERE p.channel_id = w.channel_id AND p.week = w.week) AS post_count,
        (SELECT count(*) FROM responses r WHERE r.channel_id = w.channel_id AND r.week = w.week) AS reaction_count,
        (SELECT count(DISTINCT actor) FROM responses r WHERE r.channel_id = w.channel_id AND r.week = w.week) AS reacting_users,
        (
            SELECT count(DISTINCT actor)
            FROM responses r JOIN joined j ON j.channel_id = r.channel_id AND j.user_id = r.actor AND j.week <= r.week
            WHERE r.channel_id = w.channel_id AND r.week = w.week
        ) AS engaged_subscribers
    FROM weeks w
)
SELECT *, engaged_subscribers / nullif(total_subscribers, 0) AS engagement FROM counted
