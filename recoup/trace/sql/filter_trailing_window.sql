-- uses: project_columns
SELECT * FROM project_columns WHERE install_date >= DATE '2022-04-13'
