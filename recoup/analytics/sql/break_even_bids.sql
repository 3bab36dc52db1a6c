-- uses: campaign_payback_status
WITH buys AS (
    SELECT *, max(install_date) OVER (PARTITION BY app_name, platform, tier, source, campaign) AS last_date
    FROM campaign_payback_status WHERE latest_day >= 7 AND installs > 0 AND predicted_revenue IS NOT NULL
), prices AS (
    SELECT app_name, platform, tier, source, campaign, last_date, sum(installs)::BIGINT AS installs,
           sum(cost)::DOUBLE / sum(installs) AS cost_per_install, sum(predicted_revenue) / sum(installs) AS max_bid
    FROM buys WHERE install_date >= last_date - 27 GROUP BY ALL
)
SELECT *, CASE WHEN cost_per_install > 0 THEN max_bid / cost_per_install END AS bid_headroom
FROM prices
WHERE installs > 50
