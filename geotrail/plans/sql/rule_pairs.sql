-- uses: plans.channel_mates, operators.written
SELECT * FROM channel_mates m
WHERE EXISTS (FROM written w WHERE w.user_id = m.user_left AND w.contact_id <> m.user_right AND w.first_date <= m.date)
   OR EXISTS (FROM written w WHERE w.user_id = m.user_right AND w.contact_id <> m.user_left AND w.first_date <= m.date)
