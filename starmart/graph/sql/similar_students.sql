WITH totals AS (SELECT student_id, count(*) AS total FROM attended_pairs GROUP BY 1 HAVING total >= 5)
SELECT student_a, student_b, shared / (a.total + b.total - shared) AS jaccard
FROM shared_sessions
JOIN totals a ON a.student_id = student_a
JOIN totals b ON b.student_id = student_b
WHERE 5 * shared >= 4 * (a.total + b.total - shared)
