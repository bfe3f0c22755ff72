-- uses: plans.control_totals
SELECT control_totals.*
FROM control_totals, (SELECT max(date) AS day FROM geo_events)
WHERE period = CASE dataset WHEN 'user_mart' THEN day WHEN 'zone_mart' THEN date_trunc('month', day) ELSE period END
