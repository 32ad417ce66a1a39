"""Enrollment analytics on Spark: student-record operators and reports over Parquet tables."""
