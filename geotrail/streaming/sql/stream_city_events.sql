-- uses: plans.located_layer
SELECT * FROM located_layer
