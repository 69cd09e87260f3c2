-- uses: typed_load, missing_weeks
SELECT * FROM flu_raw
UNION ALL
SELECT * FROM typed_load SEMI JOIN missing_weeks USING (region, epiweek)
