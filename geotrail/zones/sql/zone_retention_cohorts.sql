-- uses: zones.cohorts
SELECT zone_id, cohort_week, ((date - cohort_week) // 7)::INT AS week_offset, count(DISTINCT user_id) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, cohort_week) AS cohort_users FROM cohorts) JOIN located USING (user_id)
GROUP BY zone_id, cohort_week, week_offset, cohort_users
