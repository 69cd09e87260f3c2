-- uses: aq_rename_cast
SELECT * FROM aq_rename_cast
