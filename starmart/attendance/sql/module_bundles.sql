WITH RECURSIVE subsets AS (
    SELECT student_id, [module_name] AS modules FROM modules_taken
    UNION ALL
    SELECT student_id, list_append(modules, module_name)
    FROM subsets JOIN modules_taken USING (student_id)
    WHERE len(modules) < 4 AND module_name > modules[-1]
)
SELECT modules, count(*) AS student_count,
       count(*) / (SELECT count(DISTINCT student_id) FROM modules_taken) AS support
FROM subsets
WHERE len(modules) >= 2
GROUP BY modules
HAVING 50 * count(*) >= (SELECT count(DISTINCT student_id) FROM modules_taken)
