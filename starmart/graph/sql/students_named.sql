SELECT * FROM parsed_students WHERE student_name = 'Alice'
