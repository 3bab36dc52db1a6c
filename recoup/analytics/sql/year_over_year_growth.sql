-- uses: paid_attribution, season_weeks
WITH years AS (
    SELECT season_week, app_name, platform, tier, year(install_date) AS year,
           (sum(revenue) FILTER (day = 7))::DOUBLE AS early, (sum(revenue) FILTER (day = 30))::DOUBLE AS late
    FROM paid_attribution JOIN country_tier USING (country_code) JOIN season_weeks USING (install_date)
    WHERE app_name IN ('alpha', 'beta') AND day IN (7, 30) AND tier IS NOT NULL
      AND install_date BETWEEN DATE '2021-04-01' AND DATE '2022-09-14'
    GROUP BY ALL
)
SELECT *, growth_2022 / growth_2021 AS year_ratio
FROM (SELECT season_week, app_name, platform, tier,
             max(late / early) FILTER (year = 2021 AND early > 0 AND late > 0) AS growth_2021,
             max(late / early) FILTER (year = 2022 AND early > 0 AND late > 0) AS growth_2022
      FROM years GROUP BY ALL)
