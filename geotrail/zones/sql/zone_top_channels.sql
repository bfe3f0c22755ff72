-- uses: operators.located, operators.subscribed
WITH user_zones AS (
    SELECT user_id, first(city_id ORDER BY messages DESC, city_id) AS zone_id
    FROM (SELECT user_id, city_id, count(*) AS messages FROM located GROUP BY ALL)
    GROUP BY ALL
), followed AS (
    SELECT zone_id, channel_id, count(*) AS subscribers FROM subscribed JOIN user_zones USING (user_id) GROUP BY ALL
)
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY subscribers DESC, channel_id))::INT AS channel_rank,
    channel_id, subscribers, subscribers / sum(subscribers) OVER (PARTITION BY channel_id) AS local_share
FROM followed
QUALIFY channel_rank <= 10
