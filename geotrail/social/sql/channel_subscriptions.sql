-- uses: operators.subscribed
SELECT channel_id, user_id, first_date FROM subscribed
