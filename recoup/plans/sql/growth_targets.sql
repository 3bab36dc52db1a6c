-- uses: mature_growth_targets, young_growth_targets
SELECT * FROM mature_growth_targets UNION ALL SELECT * FROM young_growth_targets
