"""Runnable jobs: each reads the raw tables from a folder and returns (and where stated, writes) a result.

Every job function takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet dataset per raw
table (``<base_dir>/claim.parquet`` ...).  Reference SQL next to a job states the same result in
portable SQL over the raw tables; the test suite runs it in DuckDB and compares.
"""
