-- uses: listed_regions, iso_weeks
SELECT region, week_start, epiweek
FROM listed_regions
JOIN iso_weeks ON epiweek BETWEEN 202152 AND 202701
ANTI JOIN flu_raw USING (region, epiweek)
