"""Attendance analytics over the students, sessions and attendance tables."""
