-- uses: operators.placed
-- Messages with a sender and a position, repeats included.
SELECT *, actor AS user_id FROM placed WHERE event_type = 'message' AND actor IS NOT NULL AND has_position
