-- uses: operators.subscribed
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS channels FROM subscribed
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
    count(*) / (max(a.channels + b.channels) - count(*)) AS jaccard
FROM sized a JOIN sized b USING (channel_id)
WHERE a.user_id < b.user_id
GROUP BY ALL
HAVING shared_channels >= 2 AND jaccard >= 0.5
