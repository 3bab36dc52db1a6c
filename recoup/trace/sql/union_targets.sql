-- uses: growth_targets
SELECT * FROM growth_targets
