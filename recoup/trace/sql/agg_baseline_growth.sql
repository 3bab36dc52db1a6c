-- uses: filter_baseline_weeks
SELECT platform, tier, day, avg(growth) AS baseline_growth FROM filter_baseline_weeks GROUP BY ALL
