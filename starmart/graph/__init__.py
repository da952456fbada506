"""Loading and analysis of the attendance graph of students, sessions, instructors and modules."""
