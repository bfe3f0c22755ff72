-- uses: zones.cohorts
SELECT zone_id, cohort_week AS week, count(*) AS new_users,
    (sum(count(*)) OVER (PARTITION BY zone_id ORDER BY cohort_week))::BIGINT AS total_users
FROM cohorts
GROUP BY zone_id, cohort_week
