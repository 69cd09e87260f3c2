-- uses: listed_regions
SELECT region, count(*) AS n_records FROM flu_raw ANTI JOIN listed_regions USING (region) GROUP BY ALL
