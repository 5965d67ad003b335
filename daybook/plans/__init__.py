"""End-to-end jobs over a folder of tables: read, compute, write, return.

Every ``run_*`` function takes ``(spark, tables_dir)`` plus keyword
parameters, reads the named tables below ``tables_dir``, performs the job's
writes in a fresh folder below ``spark.checkpoint.dir`` (or a ``store`` path
given by the caller) and returns the job's result as a DataFrame.
"""
