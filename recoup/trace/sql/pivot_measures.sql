-- uses: scored_days
SELECT * EXCLUDE (season_week, has_forecast) FROM scored_days
