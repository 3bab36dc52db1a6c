-- uses: pivot_measures
SELECT * EXCLUDE (actual_cumulative_revenue, predicted_cumulative_revenue) FROM pivot_measures
