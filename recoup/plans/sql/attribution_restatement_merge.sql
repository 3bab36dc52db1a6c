-- uses: winning_restatements
SELECT a.*
FROM attribution a
ANTI JOIN winning_restatements w
  ON (a.date, a.app, a.platform, a.geo, a.pid, a.c, a.day)
     IS NOT DISTINCT FROM (w.date, w.app, w.platform, w.geo, w.pid, w.c, w.day)
UNION ALL
SELECT * EXCLUDE (restatement_id, pulled_at, withdrawn) FROM winning_restatements WHERE NOT withdrawn
