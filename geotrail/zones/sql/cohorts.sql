-- uses: operators.located
SELECT user_id, first(city_id ORDER BY date, ts NULLS FIRST) AS zone_id, date_trunc('week', min(date))::DATE AS cohort_week
FROM located
GROUP BY ALL
