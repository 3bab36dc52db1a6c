-- uses: mature_seasonal_shift
SELECT * EXCLUDE (shift, seasonal_index) FROM mature_seasonal_shift
