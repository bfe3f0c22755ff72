-- uses: plans.user_mart, plans.zone_mart, plans.recommend_mart
SELECT dataset, period, count(*) AS row_count
FROM (
    SELECT 'ods_events' AS dataset, date AS period FROM geo_events
    UNION ALL SELECT 'city_events', date FROM located
    UNION ALL SELECT 'user_mart', date FROM user_mart
    UNION ALL SELECT 'zone_mart', month FROM zone_mart
    UNION ALL SELECT 'recommend_mart', run_date FROM recommend_mart WHERE run_date = (SELECT max(date) FROM geo_events)
)
GROUP BY ALL
