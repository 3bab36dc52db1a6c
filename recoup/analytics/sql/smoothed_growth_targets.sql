-- uses: daily_cohort_curves, report_days
WITH pools AS (
    SELECT monday AS install_week, app_name, platform, tier, day, count(*) AS cohorts,
           sum(installs)::BIGINT AS installs, sum(revenue_cumulative)::DOUBLE AS revenue
    FROM (SELECT unnest(generate_series(DATE '2021-03-29', DATE '2022-01-17', INTERVAL 7 DAYS))::DATE AS monday)
    JOIN daily_cohort_curves c ON abs(c.install_week - monday) <= 14
    WHERE app_name IN ('alpha', 'beta') AND day IN (FROM report_days)
    GROUP BY ALL
)
SELECT k.* EXCLUDE (revenue), h.revenue / nullif(k.revenue, 0) AS growth
FROM pools k JOIN pools h USING (install_week, app_name, platform, tier)
WHERE k.day < 270 AND h.day = 270
