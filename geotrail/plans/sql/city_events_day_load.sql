-- uses: plans.located_layer
SELECT * FROM located_layer WHERE date = '2022-02-01'
