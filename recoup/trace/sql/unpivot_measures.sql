-- uses: scored_campaigns_export
SELECT * EXCLUDE (season_week)
FROM scored_campaigns_export UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^day_')))
