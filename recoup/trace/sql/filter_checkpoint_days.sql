-- uses: project_columns, checkpoints
SELECT * FROM project_columns WHERE day IN (FROM checkpoints)
