WITH taken AS (SELECT *, count(*) OVER (PARTITION BY module_name) AS audience FROM modules_taken)
SELECT a.module_name AS module_a, b.module_name AS module_b, count(*) AS shared_students,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT student_id) FROM taken) / (a.audience * b.audience) AS lift
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.module_name < b.module_name
GROUP BY module_a, module_b, a.audience, b.audience
