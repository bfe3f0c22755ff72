-- uses: operators.typed
SELECT date, actor AS user_id, count(*) FILTER (event_type = 'message') AS day_user_message,
    count(*) FILTER (event_type = 'reaction') AS day_user_reaction,
    count(*) FILTER (event_type = 'subscription') AS day_user_subscription
FROM typed
WHERE event_type IN ('message', 'reaction', 'subscription')
GROUP BY ALL
