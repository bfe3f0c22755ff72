-- uses: operators.typed
-- Messages with a sender and a position, repeats included, without regard to cities.
SELECT date, actor AS user_id, ts, lat, lon FROM typed WHERE event_type = 'message' AND actor IS NOT NULL AND has_position
