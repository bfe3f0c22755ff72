-- uses: operators.subscribed
SELECT * FROM subscribed
