-- uses: plans.corrected_events
-- Named like the input table, so that every definition after it reads the corrected events.
SELECT * FROM corrected_events
