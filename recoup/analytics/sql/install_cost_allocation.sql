-- uses: paid_revenue, paid_attribution
WITH spend AS (
    SELECT install_date, app_name, platform, source, country_code, (sum(cost) * 10000)::BIGINT AS units
    FROM paid_attribution WHERE day = 0 GROUP BY ALL HAVING sum(cost) > 0
), shares AS (
    SELECT install_pk,
           (units // count(*) OVER cell
               + (row_number() OVER (cell ORDER BY install_pk) <= units % count(*) OVER cell)::INT) * 0.0001 AS share
    FROM paid_installs JOIN spend USING (install_date, app_name, platform, source, country_code)
    WINDOW cell AS (PARTITION BY install_date, app_name, platform, source, country_code)
), earnings AS (
    SELECT install_pk, sum(revenue) AS earned
    FROM paid_revenue WHERE day BETWEEN 0 AND 270 AND date < DATE '2022-10-15' GROUP BY ALL
)
SELECT install_pk, share::DECIMAL(18, 4) AS allocated_cost, coalesce(earned, 0)::DECIMAL(18, 4) AS revenue,
       revenue >= allocated_cost AS paid_back
FROM shares LEFT JOIN earnings USING (install_pk)
