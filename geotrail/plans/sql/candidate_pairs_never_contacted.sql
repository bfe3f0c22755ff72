-- uses: plans.channel_mates, operators.written
SELECT user_left, user_right, count(*) AS shared_channels
FROM channel_mates m
WHERE date = '2022-02-01'
  AND NOT EXISTS (FROM written w WHERE w.user_id = user_left AND w.contact_id = user_right AND w.first_date <= m.date)
GROUP BY ALL
