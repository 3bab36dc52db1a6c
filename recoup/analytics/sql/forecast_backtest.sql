-- uses: numbered_actuals, season_growth
WITH points AS (
    SELECT cohort, app_name, platform, day, revenue_cumulative AS actual, growth
    FROM numbered_actuals JOIN season_growth USING (season_week, app_name, platform, tier, day)
    WHERE growth > 0
), sums AS (
    SELECT f.app_name, f.platform, f.day AS from_day, t.day AS to_day, count(*) AS cases,
           sum(f.actual::DOUBLE * f.growth / t.growth) AS forecast_revenue,
           sum(t.actual)::DECIMAL(18, 4) AS actual_revenue,
           sum(abs(f.actual::DOUBLE * f.growth / t.growth - t.actual)) AS missed
    FROM points f JOIN points t ON f.cohort = t.cohort AND f.day < t.day
    GROUP BY ALL
)
SELECT * EXCLUDE (missed),
       CASE WHEN actual_revenue > 0 THEN forecast_revenue / actual_revenue END AS forecast_ratio,
       CASE WHEN actual_revenue > 0 THEN if(missed / actual_revenue < 1e-9, 0, missed / actual_revenue) END
           AS error_share
FROM sums
