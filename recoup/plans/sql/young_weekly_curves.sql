-- uses: sized_cohort_revenue
WITH cohort_days AS (
    SELECT install_week, platform, install_date, tier, installs, grid.day::INT AS day,
           sum(CASE WHEN tier IS NOT NULL AND r.day BETWEEN 0 AND grid.day
                     AND install_date + grid.day::INT < DATE '2022-10-15' THEN revenue_on_day END) AS revenue
    FROM sized_cohort_revenue r, range(271) grid(day)
    WHERE app_name = 'gamma' AND install_week BETWEEN DATE '2022-08-01' AND DATE '2022-08-31'
    GROUP BY ALL
)
SELECT install_week, platform, day, 'gamma' AS app_name, sum(installs)::BIGINT AS installs,
       coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue_cumulative
FROM cohort_days
GROUP BY ALL
