-- uses: plans.recommend_mart
SELECT * FROM recommend_mart WHERE run_date BETWEEN '2022-02-01' AND '2022-02-03'
