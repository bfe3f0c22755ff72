-- uses: operators.written
SELECT * FROM written
