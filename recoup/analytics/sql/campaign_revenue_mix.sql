-- uses: paid_attribution, checkpoints
WITH cells AS (
    SELECT app_name, platform, t.campaign_type, day,
           unnest(['rev_app_open', 'rev_ads', 'rev_store', 'rev_purchase', 'rev_coins']) AS measure,
           unnest([rev_app_open, rev_ads, rev_store, rev_purchase, rev_coins]) AS amount
    FROM paid_attribution LEFT JOIN campaign_type t USING (campaign, source)
    WHERE day IN (FROM checkpoints)
)
SELECT *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY app_name, platform, campaign_type, day), 0)::DOUBLE
           AS revenue_share
FROM (SELECT * EXCLUDE (amount), coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue FROM cells GROUP BY ALL)
