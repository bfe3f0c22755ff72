-- uses: operators.written
SELECT user_id, contact_id, first_date FROM written WHERE user_id <> contact_id
