-- uses: iso_weeks
SELECT region, epiweek, week_start_date, week_start FROM flu_legacy LEFT JOIN iso_weeks USING (epiweek)
