-- uses: campaign_checkpoint_actuals, season_weeks
SELECT *,
       dense_rank() OVER (ORDER BY install_date, app_name, platform, tier, source, campaign,
                                   campaign_type, network_group, cost, installs) AS cohort
FROM campaign_checkpoint_actuals JOIN season_weeks USING (install_date)
