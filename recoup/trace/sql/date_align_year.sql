-- uses: paid_attribution, season_weeks
SELECT install_date, (install_date + to_years(2021 - year(install_date)))::DATE AS season_date, season_week,
       count(*) AS attribution_rows
FROM paid_attribution LEFT JOIN season_weeks USING (install_date)
GROUP BY ALL
