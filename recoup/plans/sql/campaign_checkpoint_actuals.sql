-- uses: paid_attribution
SELECT install_date, app_name, platform, tier, source, campaign, t.campaign_type, g.network_group, day,
       date_trunc('week', install_date)::DATE AS install_week,
       sum(coalesce(cost, 0))::DECIMAL(18, 4) AS cost,
       sum(users)::BIGINT AS installs,
       sum(revenue)::DECIMAL(18, 4) AS revenue_cumulative
FROM paid_attribution
LEFT JOIN country_tier USING (country_code)
LEFT JOIN campaign_type t USING (campaign, source)
LEFT JOIN network_groups g USING (campaign, source)
WHERE install_date >= DATE '2022-04-13' AND day IN (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)
GROUP BY ALL
