-- uses: checkpoints
SELECT day FROM checkpoints UNION ALL SELECT 270
