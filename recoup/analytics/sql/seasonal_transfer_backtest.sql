-- uses: mature_growth_targets
WITH targets AS (
    SELECT *, install_week BETWEEN DATE '2021-08-01' AND DATE '2021-08-31' AS is_baseline
    FROM mature_growth_targets WHERE growth > 0
), flats AS (
    SELECT app_name, platform, day, avg(growth) AS flat FROM targets WHERE is_baseline GROUP BY ALL
), shifts AS (
    SELECT app_name AS lender, install_week, platform, tier, day, growth / baseline AS shift
    FROM targets
    JOIN (SELECT app_name, platform, tier, day, avg(growth) AS baseline FROM targets WHERE is_baseline GROUP BY ALL)
        USING (app_name, platform, tier, day)
), errors AS (
    SELECT app_name, platform, day, count(*) AS cases,
           avg(abs(flat * shift - growth) / growth) AS with_seasons, avg(abs(flat - growth) / growth) AS without_seasons
    FROM targets JOIN flats USING (app_name, platform, day) JOIN shifts USING (install_week, platform, tier, day)
    WHERE NOT is_baseline AND lender <> app_name
    GROUP BY ALL
)
SELECT app_name, platform, day, cases,
       if(with_seasons < 1e-9, 0, with_seasons) AS transfer_error,
       if(without_seasons < 1e-9, 0, without_seasons) AS flat_error
FROM errors
