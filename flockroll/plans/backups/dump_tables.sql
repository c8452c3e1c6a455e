-- uses: database_backup
SELECT coalesce(name, 'Total') AS table_name, sum(size)::BIGINT AS row_count
FROM (
    SELECT table_name AS name, row_count AS size FROM database_backup WHERE table_name <> 'Total'
    UNION ALL SELECT 'bishop_notes', count(*) FROM bishop_notes
    UNION ALL SELECT 'leadership_notes', count(*) FROM leadership_notes
)
GROUP BY ROLLUP (name)
