-- uses: paid_installs
SELECT *
FROM paid_installs
WHERE app_name IN ('alpha', 'beta') AND install_date BETWEEN DATE '2021-04-01' AND DATE '2022-01-17'
