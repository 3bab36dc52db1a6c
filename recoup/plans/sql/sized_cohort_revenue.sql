-- uses: mature_cohort_revenue, young_cohort_revenue, cohort_install_counts
SELECT r.*, n.installs
FROM (FROM mature_cohort_revenue UNION ALL FROM young_cohort_revenue) r
JOIN cohort_install_counts n
  ON r.install_date = n.install_date AND r.app_name = n.app_name AND r.platform = n.platform
 AND r.tier IS NOT DISTINCT FROM n.tier
WHERE n.installs > 50
