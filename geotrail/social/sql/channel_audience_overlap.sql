-- uses: operators.subscribed
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS audience FROM subscribed
), compared AS (
    SELECT a.channel_id, b.channel_id AS other_channel_id, count(*) AS shared_users,
        count(*) / (max(a.audience + b.audience) - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (user_id)
    WHERE a.channel_id <> b.channel_id
    GROUP BY ALL
)
SELECT channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY jaccard DESC, shared_users DESC, other_channel_id))::INT AS overlap_rank,
    other_channel_id, shared_users, jaccard
FROM compared
QUALIFY overlap_rank <= 10
