-- uses: plans.located_layer
SELECT * FROM located_layer WHERE date BETWEEN '2022-02-01' AND '2022-03-31'
