-- uses: cohort_revenue
SELECT * FROM cohort_revenue WHERE app_name = 'gamma' AND install_date >= DATE '2022-01-15'
