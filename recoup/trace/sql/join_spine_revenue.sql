-- uses: join_day_spine
SELECT s.*, coalesce(revenue_on_day, 0)::DECIMAL(18, 4) AS revenue_on_day
FROM join_day_spine s
LEFT JOIN sized_cohort_revenue r
  ON s.install_date = r.install_date AND s.app_name = r.app_name AND s.platform = r.platform
 AND s.tier IS NOT DISTINCT FROM r.tier AND s.day = r.day
