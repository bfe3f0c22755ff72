-- uses: plans.user_mart
SELECT * FROM user_mart WHERE date BETWEEN '2022-02-01' AND '2022-03-31'
