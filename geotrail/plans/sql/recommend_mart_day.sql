-- uses: plans.recommend_mart
SELECT * EXCLUDE (run_date) FROM recommend_mart WHERE run_date = '2022-02-01'
