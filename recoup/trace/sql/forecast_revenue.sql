-- uses: pivot_measures
SELECT * EXCLUDE (target_cumulative_revenue) FROM pivot_measures
