WITH countries AS (
    SELECT geo, count(*) AS n, coalesce(sum(cost), 0) AS cost FROM attribution WHERE day = 0 GROUP BY ALL
), campaigns AS (
    SELECT c, pid, count(*) AS n, coalesce(sum(cost), 0) AS cost FROM attribution WHERE day = 0 GROUP BY ALL
), used(lookup, key_value, source, found, attribution_rows, cost) AS (
    SELECT 'country_tier', geo, NULL, ARRAY(SELECT tier FROM country_tier WHERE country_code = geo), n, cost
    FROM countries
    UNION ALL
    SELECT 'campaign_type', c, pid,
           ARRAY(SELECT t.campaign_type FROM campaign_type t WHERE campaign = c AND source = pid), n, cost
    FROM campaigns
    UNION ALL
    SELECT 'network_groups', c, pid,
           ARRAY(SELECT network_group FROM network_groups WHERE campaign = c AND source = pid), n, cost
    FROM campaigns
), counted AS (
    SELECT *, len(found) AS matches, (list_unique(found) + (list_count(found) < len(found))::INT)::BIGINT AS labels
    FROM used
)
SELECT lookup, key_value, source,
       CASE WHEN matches = 0 THEN 'missing'
            WHEN matches = 1 AND found[1] IS NULL THEN 'blank'
            WHEN matches > 1 AND labels = 1 THEN 'repeated'
            WHEN labels > 1 THEN 'conflicting' END AS problem,
       matches, labels, attribution_rows, cost::DECIMAL(18, 4) AS cost
FROM counted
WHERE problem IS NOT NULL
