-- uses: plans.feed_lines_ingest
SELECT status, date, event_type, count(DISTINCT line_id) AS line_count, max(received_at) AS last_received_at
FROM feed_lines_ingest JOIN feed_lines USING (line_id)
GROUP BY ALL
