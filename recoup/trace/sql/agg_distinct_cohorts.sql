-- uses: sized_cohort_revenue
SELECT DISTINCT * EXCLUDE (day, revenue_on_day) FROM sized_cohort_revenue
