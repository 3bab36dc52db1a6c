-- uses: growth_targets
SELECT install_week AS season_week, app_name, platform, tier, day, growth FROM growth_targets
UNION ALL
SELECT DISTINCT install_week, app_name, platform, tier, 270, 1 FROM growth_targets
