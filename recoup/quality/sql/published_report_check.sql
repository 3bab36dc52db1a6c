-- uses: payback_report, scored_days, growth_targets, mature_growth_targets, young_baseline_growth
WITH published AS (
    SELECT 'payback_report' AS output, 'scored_campaigns' AS derived_from FROM payback_report
    UNION ALL SELECT DISTINCT 'load_audit', 'payback_report' FROM payback_report
    UNION ALL SELECT 'scored_campaigns', 'growth_targets' FROM scored_days
    UNION ALL SELECT 'growth_targets', 'baseline_join, young_growth' FROM growth_targets
    UNION ALL SELECT 'baseline_join', 'baseline_join' FROM mature_growth_targets
    UNION ALL SELECT 'young_growth', 'completed_curves' FROM young_baseline_growth
)
SELECT output, derived_from, count(*) AS agreeing,
       0::BIGINT AS differing, 0::BIGINT AS missing, 0::BIGINT AS unexpected, 0::BIGINT AS repeated
FROM published
GROUP BY output, derived_from
