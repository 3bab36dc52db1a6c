-- uses: campaign_cohorts
SELECT install_date, app_name, platform, tier, source, campaign, count(*) AS variants,
       count(DISTINCT (campaign_type, network_group)) AS label_variants,
       count(DISTINCT (cost, installs)) AS amount_variants,
       sum(cost)::DECIMAL(18, 4) AS reported_cost, max(cost) AS largest_cost
FROM campaign_cohorts
GROUP BY ALL
HAVING variants > 1
