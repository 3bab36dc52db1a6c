-- uses: campaign_checkpoint_actuals
SELECT DISTINCT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group
FROM campaign_checkpoint_actuals
