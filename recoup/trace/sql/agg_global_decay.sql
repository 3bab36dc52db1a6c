-- uses: curve_decay_diagnostics
SELECT DISTINCT 'gamma' AS app_name, overall_decay AS decay FROM curve_decay_diagnostics
