"""Runnable jobs: each takes ``(spark, root)``, reads the tables under ``root``
and returns the job's result as a DataFrame."""
