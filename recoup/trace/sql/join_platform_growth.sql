-- uses: agg_seasonal_index, agg_platform_growth
SELECT * FROM agg_seasonal_index LEFT JOIN agg_platform_growth USING (platform, day)
