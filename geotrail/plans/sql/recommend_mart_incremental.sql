-- uses: plans.recommend_mart_day
SELECT * FROM recommend_mart_day
