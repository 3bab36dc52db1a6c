-- uses: paid_attribution
SELECT install_date, app_name, platform, country_code, source, campaign, day, users, cost,
       revenue::DECIMAL(22, 4) AS revenue
FROM paid_attribution
