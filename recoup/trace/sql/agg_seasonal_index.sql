-- uses: mature_seasonal_shift
SELECT install_week, platform, tier, day, avg(shift) AS seasonal_index FROM mature_seasonal_shift GROUP BY ALL
