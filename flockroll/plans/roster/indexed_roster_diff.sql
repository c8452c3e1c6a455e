-- uses: roster_diff
SELECT * FROM roster_diff
