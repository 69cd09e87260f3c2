-- uses: flu_payload_rows
SELECT 'stored' AS origin, * FROM flu_raw
UNION ALL BY NAME
SELECT 'landed' AS origin, * FROM flu_payload_rows
