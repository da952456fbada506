SELECT student_a, student_b, shared AS shared_sessions FROM shared_sessions WHERE shared >= 5
