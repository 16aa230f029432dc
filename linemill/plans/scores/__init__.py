"""Exam scores: an external table partitioned by month, and reports on it."""
