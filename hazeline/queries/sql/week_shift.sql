SELECT region, epiweek, yearweek(week_start - 7) AS previous_epiweek, yearweek(week_start + 7) AS next_epiweek,
       yearweek(week_start - 364) AS year_ago_epiweek
FROM flu_raw
