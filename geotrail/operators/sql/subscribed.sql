-- uses: operators.typed
SELECT subscription_channel AS channel_id, subscriber AS user_id,
    min(date) AS first_date, max(date) AS last_date, count(*) AS event_count
FROM typed
WHERE event_type = 'subscription' AND subscription_channel IS NOT NULL AND subscriber IS NOT NULL
GROUP BY subscription_channel, subscriber
