-- uses: campaign_payback_status
WITH points AS (
    SELECT buy, install_date, app_name, platform, day,
           latest_revenue::DOUBLE * first(growth) OVER (PARTITION BY buy ORDER BY day) / growth AS forecast
    FROM (SELECT *, row_number() OVER () AS buy FROM campaign_payback_status)
    JOIN season_growth USING (season_week, app_name, platform, tier)
    WHERE day >= latest_day
    QUALIFY bool_and(coalesce(growth > 0, false)) OVER (PARTITION BY buy)
), spans AS (
    SELECT *, lead(day) OVER onward AS next_day, lead(forecast) OVER onward AS next_forecast
    FROM points WINDOW onward AS (PARTITION BY buy ORDER BY day)
), ages AS (
    SELECT *, unnest(range(day + 1, next_day + 1))::INT AS age, (next_forecast - forecast) / (next_day - day) AS earns
    FROM spans
)
SELECT app_name, platform, date_trunc('month', install_date + age)::DATE AS revenue_month,
       count(DISTINCT buy) AS buys, if(abs(sum(earns)) <= 1e-9, 0, sum(earns)) AS projected_revenue
FROM ages
GROUP BY ALL
