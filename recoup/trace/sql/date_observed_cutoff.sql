-- uses: join_day_spine
SELECT * FROM join_day_spine WHERE install_date + day < DATE '2022-10-15'
