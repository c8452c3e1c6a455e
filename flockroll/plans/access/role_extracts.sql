SELECT viewer_rank, 'visits' AS table_name, id, unit_id, visit_title AS title
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS viewer_rank FROM visits)
WHERE viewer_rank = 1
    OR viewer_rank <= permission_level AND private_to_bishop IS NOT TRUE
        AND viewer_rank
            <= CASE sensitivity WHEN 'leadership' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'ward_council' THEN 5 END
UNION ALL
SELECT viewer_rank, 'tasks', id, unit_id, task_title
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS viewer_rank FROM tasks)
WHERE viewer_rank = 1 OR viewer_rank <= permission_level
