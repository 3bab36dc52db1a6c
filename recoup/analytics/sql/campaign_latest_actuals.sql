-- uses: paid_attribution, checkpoints
SELECT *
FROM (SELECT install_date, app_name, platform, tier, source, campaign, day AS latest_day,
             sum(coalesce(cost, 0))::DECIMAL(18, 4) AS cost, sum(users)::BIGINT AS installs,
             sum(revenue)::DECIMAL(18, 4) AS latest_revenue
      FROM paid_attribution LEFT JOIN country_tier USING (country_code)
      WHERE install_date >= DATE '2022-04-13' AND day IN (FROM checkpoints)
      GROUP BY ALL)
QUALIFY latest_day = max(latest_day) OVER (PARTITION BY install_date, app_name, platform, tier, source, campaign)
