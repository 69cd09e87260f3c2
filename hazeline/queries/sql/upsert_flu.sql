-- uses: typed_load
SELECT * FROM flu_raw ANTI JOIN typed_load USING (region, epiweek)
UNION ALL
SELECT * FROM typed_load
