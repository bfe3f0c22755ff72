-- uses: operators.subscribed
-- Senders of a run date who shared a channel by then: for the first days of February 2022 and the last date.
WITH members AS (
    SELECT DISTINCT t.date, s.channel_id, s.user_id
    FROM typed t JOIN subscribed s ON s.user_id = t.actor AND s.first_date <= t.date
    WHERE t.event_type = 'message'
      AND (t.date BETWEEN '2022-02-01' AND '2022-02-03' OR t.date = (SELECT max(date) FROM typed))
)
SELECT date, channel_id, l.user_id AS user_left, r.user_id AS user_right
FROM members l JOIN members r USING (date, channel_id)
WHERE l.user_id < r.user_id
