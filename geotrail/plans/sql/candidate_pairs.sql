-- uses: plans.rule_pairs
SELECT channel_id, user_left, user_right FROM rule_pairs WHERE date = '2022-02-01'
