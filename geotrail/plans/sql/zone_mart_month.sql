-- uses: plans.zone_mart
SELECT * FROM zone_mart WHERE month = '2022-02-01'
