-- uses: growth_targets
SELECT *
FROM growth_targets
PIVOT (max(growth) FOR day IN (
    1 AS growth_1_to_270, 3 AS growth_3_to_270, 7 AS growth_7_to_270, 14 AS growth_14_to_270,
    30 AS growth_30_to_270, 60 AS growth_60_to_270, 90 AS growth_90_to_270, 120 AS growth_120_to_270,
    150 AS growth_150_to_270, 180 AS growth_180_to_270))
