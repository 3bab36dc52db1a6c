-- uses: window_increments, young_curve_walk
SELECT i.*, step AS filled_increment
FROM window_increments i JOIN young_curve_walk USING (install_week, platform, day)
