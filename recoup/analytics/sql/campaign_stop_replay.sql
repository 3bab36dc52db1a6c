-- uses: mature_growth_targets
WITH buys AS (
    SELECT is_closing, date AS install_date, date_trunc('week', date)::DATE AS install_week, app AS app_name, platform,
           tier, pid AS source, c AS campaign, day, sum(coalesce(cost, 0)) AS cost,
           sum(coalesce(rev_app_open, 0) + coalesce(rev_ads, 0) + coalesce(rev_store, 0)
               + coalesce(rev_purchase, 0) + coalesce(rev_coins, 0)) AS revenue
    FROM (SELECT *, false AS is_closing FROM attribution
          UNION ALL BY NAME SELECT *, true AS is_closing FROM attribution_horizon WHERE day = 270)
    LEFT JOIN country_tier ON geo = country_code
    WHERE app IN ('alpha', 'beta') AND platform IN ('ios', 'android') AND pid <> 'Organic'
      AND date BETWEEN DATE '2021-04-01' AND DATE '2022-01-17'
    GROUP BY ALL
), stops AS (
    SELECT app_name, platform, tier, source, campaign, day AS rule_day, min(install_date + day + 1) AS stop_date
    FROM buys JOIN mature_growth_targets USING (install_week, app_name, platform, tier, day)
    WHERE NOT is_closing AND cost > 0 AND cost > revenue AND cost::DOUBLE > revenue::DOUBLE * growth
    GROUP BY ALL
)
SELECT s.*, count(b.install_date) AS cancelled_buys, coalesce(sum(b.cost), 0)::DECIMAL(18, 4) AS cost_saved,
       coalesce(sum(b.revenue), 0)::DECIMAL(18, 4) AS revenue_lost
FROM stops s LEFT JOIN (FROM buys WHERE is_closing) b
    ON s.app_name = b.app_name AND s.platform = b.platform AND s.tier = b.tier AND s.source = b.source
   AND s.campaign IS NOT DISTINCT FROM b.campaign AND b.install_date >= s.stop_date
GROUP BY ALL
