-- uses: campaign_payback_status, attribution_restatement_merge
WITH sums AS (
    SELECT date AS install_date, app AS app_name, platform, tier, pid AS source, c AS campaign, day,
           sum(coalesce(cost, 0))::DECIMAL(18, 4) AS cost,
           sum(list_sum([0, rev_app_open, rev_ads, rev_store, rev_purchase, rev_coins]))::DECIMAL(18, 4)
               AS latest_revenue
    FROM attribution_restatement_merge LEFT JOIN country_tier ON geo = country_code
    WHERE app IN ('alpha', 'beta', 'gamma') AND platform IN ('ios', 'android') AND pid <> 'Organic'
      AND date >= DATE '2022-04-13' AND day IN (FROM checkpoints)
    GROUP BY ALL
), corrected AS (
    SELECT *,
           CASE WHEN cost <= 0 THEN 'no_cost'
                WHEN latest_revenue >= cost THEN 'paid_back'
                WHEN growth IS NULL THEN 'no_forecast'
                WHEN latest_revenue::DOUBLE * growth >= cost THEN 'on_track'
                ELSE 'behind' END AS status
    FROM sums JOIN season_weeks USING (install_date)
    LEFT JOIN season_growth USING (season_week, app_name, platform, tier, day)
    QUALIFY day = max(day) OVER (PARTITION BY install_date, app_name, platform, tier, source, campaign)
)
SELECT install_date, app_name, platform, tier, source, campaign,
       max(cost) FILTER (NOT later) AS cost_before, max(cost) FILTER (later) AS cost_after,
       max(latest_revenue) FILTER (NOT later) AS latest_revenue_before,
       max(latest_revenue) FILTER (later) AS latest_revenue_after,
       max(status) FILTER (NOT later) AS status_before, max(status) FILTER (later) AS status_after
FROM (SELECT *, false AS later FROM campaign_payback_status UNION ALL BY NAME SELECT *, true AS later FROM corrected)
GROUP BY ALL
HAVING (cost_before, latest_revenue_before, status_before)
       IS DISTINCT FROM (cost_after, latest_revenue_after, status_after)
