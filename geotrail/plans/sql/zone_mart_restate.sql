-- uses: plans.geo_events, plans.zone_mart
SELECT *, month IN (SELECT date_trunc('month', date)::DATE FROM resent_events) AS restated FROM zone_mart
