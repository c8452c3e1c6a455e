-- uses: roster_import
SELECT * FROM roster_import
