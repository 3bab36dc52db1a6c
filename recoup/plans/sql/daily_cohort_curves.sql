-- uses: sized_cohort_revenue
WITH spine AS (
    SELECT *, unnest(range(271))::INT AS day
    FROM (SELECT DISTINCT install_date, app_name, platform, tier, install_week, installs
          FROM sized_cohort_revenue WHERE tier IS NOT NULL)
)
SELECT install_date, app_name, platform, tier, day, s.install_week, s.installs,
       sum(coalesce(revenue_on_day, 0))
           OVER (PARTITION BY install_date, app_name, platform, tier ORDER BY day)::DECIMAL(18, 4)
           AS revenue_cumulative
FROM spine s LEFT JOIN sized_cohort_revenue USING (install_date, app_name, platform, tier, day)
WHERE install_date + day < DATE '2022-10-15'
