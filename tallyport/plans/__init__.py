"""Multi-step jobs that write output: extracts, landing, loads, marts and their orchestration.

Every job takes ``(spark, data_dir, work_dir)``, is safe to rerun, and returns what it wrote.
"""
