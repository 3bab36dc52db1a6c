-- uses: curve_decay_diagnostics
SELECT DISTINCT install_week, platform, 'gamma' AS app_name, ratios_used, curve_decay FROM curve_decay_diagnostics
