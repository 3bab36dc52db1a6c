SELECT *
FROM attribution_restatements
QUALIFY row_number() OVER (PARTITION BY date, app, platform, geo, pid, c, day
                           ORDER BY pulled_at DESC, restatement_id DESC) = 1
