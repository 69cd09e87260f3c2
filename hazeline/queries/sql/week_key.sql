SELECT point_id, date, yearweek(date) AS epiweek FROM weather_raw
