-- uses: paid_installs
SELECT country_code, install_pk, install_date, app_name, platform, source, tier
FROM paid_installs LEFT JOIN country_tier USING (country_code)
