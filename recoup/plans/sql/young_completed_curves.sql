-- uses: young_curve_walk
SELECT * EXCLUDE (step) FROM young_curve_walk
