-- uses: young_baseline_growth
SELECT platform, day, avg(growth) AS platform_growth FROM young_baseline_growth GROUP BY ALL
