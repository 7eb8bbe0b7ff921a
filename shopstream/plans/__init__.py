"""Named reports and jobs: each reads a data folder and returns its result DataFrame.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet data
set per table, plus keyword parameters with the defaults the reports use.  Where a report
can be stated in plain SQL, the SQL sits beside it as a constant named for what it computes;
the tests run that SQL in DuckDB over the same tables and compare.
"""
