-- uses: operators.latest_homes
SELECT * FROM latest_homes
