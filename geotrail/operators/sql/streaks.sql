-- uses: operators.located
WITH numbered AS (
    SELECT *, date - (row_number() OVER (PARTITION BY user_id, city_id ORDER BY date) - 1)::INT AS anchor
    FROM (SELECT DISTINCT user_id, city_id, city_name, date FROM located)
)
SELECT user_id, city_id, city_name, anchor, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM numbered
GROUP BY ALL
