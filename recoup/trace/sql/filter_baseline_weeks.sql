-- uses: mature_growth_targets
SELECT * FROM mature_growth_targets WHERE year(install_week) = 2021 AND month(install_week) = 8
