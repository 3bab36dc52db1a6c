-- uses: mature_seasonal_shift, young_baseline_growth
SELECT install_week, 'gamma' AS app_name, platform, tier, day, seasonal_index * own_growth AS growth
FROM (SELECT install_week, platform, tier, day, avg(shift) AS seasonal_index FROM mature_seasonal_shift GROUP BY ALL)
LEFT JOIN (SELECT platform, day, avg(growth) AS own_growth FROM young_baseline_growth GROUP BY ALL)
    USING (platform, day)
