-- uses: mature_growth_targets
WITH compared AS (
    SELECT *,
           avg(growth) FILTER (install_week BETWEEN DATE '2021-08-01' AND DATE '2021-08-31')
               OVER (PARTITION BY platform, tier, day) AS baseline_growth
    FROM mature_growth_targets
), shifted AS (
    SELECT *, growth / nullif(baseline_growth, 0) AS shift FROM compared
)
SELECT *, avg(shift) OVER (PARTITION BY install_week, platform, tier, day) AS seasonal_index FROM shifted
