SELECT DISTINCT region, epiweek FROM flu_raw WHERE epiweek BETWEEN 202152 AND 202701
