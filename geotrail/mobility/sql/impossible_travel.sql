-- uses: mobility.hops
SELECT user_id, from_ts, ts AS to_ts, hop_km AS distance_km,
    hop_km / (nullif(epoch_us(ts) - epoch_us(from_ts), 0) / 3.6e9) AS speed_kmh
FROM hops
WHERE hop_km > 100 AND (ts = from_ts OR speed_kmh > 1000)
