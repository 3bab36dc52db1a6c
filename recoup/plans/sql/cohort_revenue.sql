-- uses: paid_revenue
SELECT install_date, app_name, platform, tier, day,
       date_trunc('week', install_date)::DATE AS install_week,
       sum(revenue)::DECIMAL(18, 4) AS revenue_on_day
FROM paid_revenue LEFT JOIN country_tier USING (country_code)
GROUP BY ALL
