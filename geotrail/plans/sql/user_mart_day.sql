-- uses: plans.user_mart
SELECT * FROM user_mart WHERE date = '2022-02-01'
