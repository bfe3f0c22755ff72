-- uses: operators.typed
WITH lags AS (
    SELECT event_type, (date - ts::DATE)::INT AS lag_days FROM typed
), shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY event_type, lag_days IS NULL ORDER BY lag_days) AS reached FROM lags
)
SELECT event_type, lag_days, count(*) AS row_count, if(lag_days IS NULL, NULL, max(reached)) AS cumulative_share
FROM shares
GROUP BY event_type, lag_days
