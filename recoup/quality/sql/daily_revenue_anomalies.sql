-- uses: paid_revenue
WITH daily AS (
    SELECT app_name, platform, country_code, date, coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue
    FROM (SELECT app_name, platform, country_code, date, revenue FROM paid_revenue
          UNION ALL
          SELECT *, DATE '2021-04-01' + unnest(range(600))::INT, 0
          FROM (SELECT DISTINCT app_name, platform, country_code FROM paid_installs))
    WHERE date BETWEEN DATE '2021-04-01' AND DATE '2022-10-14'
    GROUP BY ALL
), compared AS (
    SELECT * EXCLUDE (earlier), (earlier[14] + earlier[15]) * 0.5 AS usual
    FROM (SELECT *, list_sort(list(revenue) OVER (PARTITION BY app_name, platform, country_code ORDER BY date
                                                  ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS earlier
          FROM daily)
)
SELECT * EXCLUDE (usual), usual::DOUBLE AS usual_revenue, if(revenue > 2 * usual, 'spike', 'drop') AS direction
FROM compared
WHERE date >= DATE '2021-05-01' AND usual >= 1 AND (revenue > 2 * usual OR revenue < 0.5 * usual)
