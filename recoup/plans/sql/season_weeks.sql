SELECT DISTINCT date AS install_date,
       date_trunc('week', make_date(2021, month(date), least(day(date), if(month(date) = 2, 28, 31))))::DATE
           AS season_week
FROM attribution
