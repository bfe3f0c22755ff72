-- uses: operators.positioned
SELECT DISTINCT user_id, ts, lat, lon FROM positioned WHERE ts IS NOT NULL
