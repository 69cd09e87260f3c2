-- uses: listed_regions
SELECT * FROM flu_raw f SEMI JOIN listed_regions r ON r.region = lower(f.region)
