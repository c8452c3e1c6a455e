-- uses: roster_normalize, latest_pulls
SELECT * FROM roster_normalize JOIN latest_pulls USING (unit_id, pull_ts)
