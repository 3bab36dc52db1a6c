-- uses: paid_attribution
SELECT install_date, app_name, platform, tier, sum(users)::BIGINT AS installs
FROM paid_attribution LEFT JOIN country_tier USING (country_code)
WHERE day = 0 AND install_date >= DATE '2021-04-01'
GROUP BY ALL
