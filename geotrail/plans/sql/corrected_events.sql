-- uses: plans.newest_deliveries
SELECT *, NULL::INT AS delivery FROM geo_events WHERE date NOT IN (SELECT date FROM resent_events)
UNION ALL
SELECT * FROM newest_deliveries
