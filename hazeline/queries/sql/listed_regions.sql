-- The distinct region codes of the settings list.
SELECT DISTINCT lower(trim(region, ' ')) AS region FROM flu_regions WHERE trim(region, ' ') != ''
